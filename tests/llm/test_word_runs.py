import random
import re

import numpy as np
import pyarrow as pa

from dropzone.llm import word_runs
from dropzone.llm.words import find_words

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words):
    """All runs by trying every start and period."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def odd_texts():
    draw = random.Random(3)
    texts = [None, "", " \t\n", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3 + "a", "a b c " * 5 + "a b", "x " * 7 + "y " * 7, "é é " * 9]
    texts += [" ".join(draw.choice("ab") for _ in range(draw.randrange(60))) for _ in range(150)]
    texts += [" ".join(str(draw.randrange(6)) for _ in range(40)) + " p q r s" * draw.randrange(3, 7) + " t" for _ in range(20)]
    return texts + ["one two three one two three four " * 6, "a a b " * 9 + "a a a a a a a"]


def test_runs_equal_a_plain_search(spark):
    texts = odd_texts()
    found = word_runs.collapse_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(WORD, texts[row.doc_id] or "")
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == sorted(runs, key=lambda r: (r[0], r[2])), texts[row.doc_id]
        assert row.n_words == len(words) and row.collapsed == plain_collapse(words, runs)


def test_very_long_texts_take_little_time():
    # A phrase of 1,000 words repeated 400 times, one word repeated, and words that never repeat.
    phrase = " ".join(f"w{i}" for i in range(1000))
    texts = [f"{phrase} " * 400, "again " * 300_000, " ".join(map(str, range(300_000)))]
    words = find_words(pa.array(texts))
    edge = 400_000
    assert word_runs.find_runs(words.hashes, words.counts).tolist() == [[0, edge, 1000], [edge, 300_000, 1]]


def test_rare_words_split_a_text_again_and_again():
    # "b" is frequent in the whole text but rare in the part that "x" cuts off.
    words = np.array([ord(c) for c in "abaaaba" + "x" + "bbbbbbbb"], np.uint64)
    assert word_runs.split_by_rare_words(words, np.zeros(len(words), np.int64)).tolist() == list(range(8, 16))

import random
from collections import Counter

import pyarrow as pa
import pytest

from dropzone.llm import repeated_passages


def plain_removal(texts, length):
    """Removed bytes, runs of them, and what is left, by counting every passage."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(raw[i : i + length] for raw in raws for i in range(len(raw) - length + 1))
    for raw in raws:
        gone = [False] * len(raw)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        yield len(raw), sum(gone), runs, bytes(b for b, g in zip(raw, gone) if not g)


def odd_texts(length):
    draw = random.Random(11)
    letters = "abcdefghij éß\n"
    prose = lambda n: "".join(draw.choice(letters) for _ in range(n))
    shared = [prose(n) for n in (length - 5, length, length + 1, 3 * length)]
    texts = [None, "", "a", prose(length - 1), "x" * length, "y" * (length + 1), "z" * 5000, "abc" * 1000, "abcab" * 700]
    texts += [prose(draw.randrange(300)) + draw.choice(shared) + prose(draw.randrange(300)) + draw.choice(shared) for _ in range(40)]
    texts += [texts[12], texts[12], texts[13][:-3], texts[14][5:], texts[15] + texts[16], shared[1], shared[0], shared[0] + "!"]
    return texts


@pytest.mark.parametrize("length, crowd", [(400, 4096), (100, 4096), (100, 1)])
def test_removal_equals_a_plain_count(spark, monkeypatch, length, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    texts = odd_texts(length)
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents, length).collect()}
    for i, expected in enumerate(plain_removal(texts, length)):
        assert tuple(found[i])[1:] == expected, i


@pytest.mark.parametrize("part", [130, 1000, 1 << 18])
def test_stretches_hold_each_passage_once(monkeypatch, part):
    monkeypatch.setattr(repeated_passages, "PART", part)
    texts, found, marks = odd_texts(100), Counter(), {}
    for rows in repeated_passages.cut_stretches(pa.array(texts), 100):
        for number, start, passages, times, mark, _ in zip(*(x.tolist() for x in rows)):
            raw = texts[number].encode()
            for i in range(start, start + passages * times):
                found[number, i] += 1
                assert marks.setdefault(raw[i : i + 100], mark) == mark
    assert found == Counter((k, i) for k, t in enumerate(texts) for i in range(len((t or "").encode()) - 99))


def test_repeated_rows_are_copies(spark):
    long = "".join(map(str, range(300)))
    rows = [(1, long), (1, long), (None, long[::-1]), (None, long[::-1]), (2, "x" + long[500:][::-1]), (None, None), (3, long[:399])]
    found = repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in found) == sorted(
        [("1", 790, 790)] * 2 + [("None", 790, 790)] * 2 + [("2", 291, 0), ("None", 0, 0), ("3", 399, 0)]
    )
    assert repeated_passages.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

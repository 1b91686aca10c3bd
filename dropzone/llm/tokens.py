"""Token ids of whole texts, with each distinct word tokenised once per Python worker.

For tokenizers that never join characters across white space, a text's ids are
its words' ids in order.  Natural text repeats its words, so a table of words
already seen replaces most of the work.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from dropzone.llm.words import find_words

# Words one worker remembers (about 150 bytes each) before it starts afresh.
KEPT_WORDS = 1_000_000
_SLOTS = 1 << 21


class _ByteSpelling(dict):
    """Spells characters as byte-level tokenizers do, for str.translate."""

    def __init__(self):
        super().__init__()
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelt = self.split.pre_tokenize_str(chr(code))[0][0]
        return spelt


class WordTokenizer:
    """A tokenizer file, and the ids of the words seen so far."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        probe = "two words,\n\tmore  words. "
        if self._encode(probe) != [i for w in probe.split() for i in self._encode(w)]:
            raise ValueError(f"{path} joins characters across white space; its texts can't be tokenised by word")
        self.folds_case = self._encode("WorD") == self._encode("word")
        self.spelling = _ByteSpelling()
        # Letters alone skip the tokenizer's own splitting where that changes nothing.
        samples = ("a", "word", "zqxjkv", "été", "größe", "internationalisation")
        self.plain = all(self._letters(w) == self._encode(w) for w in samples)
        self.marks = {m: self._encode(m) for m in ".,!|" if all(self._encode(w + m) == self._encode(w) + self._encode(m) for w in samples)}
        self._forget()

    def _forget(self) -> None:
        self.entries: dict[int, int] = {}
        self.keys, self.at = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int64)
        self.first, self.size, self.flat, self.used = np.zeros(1024, np.int64), np.zeros(1024, np.int64), np.zeros(4096, np.uint32), 0

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _letters(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word.translate(self.spelling))]

    def _word_ids(self, word: str) -> list[int]:
        if self.plain and word.isalpha() and word.islower() and unicodedata.is_normalized("NFC", word):
            return self._letters(word)
        # Some letters fall apart into a letter and a mark when the tokenizer normalises them.
        if word[-1] in self.marks and unicodedata.normalize("NFC", word[:-1]).lower().isalpha():
            return self._word_ids(word[:-1]) + self.marks[word[-1]]
        return self._encode(word)

    def _entry(self, key: int, word: bytes) -> int:
        """The number under which a word's ids are kept."""
        if (entry := self.entries.get(key)) is not None:
            return entry
        ids = self._word_ids(word.decode())
        self.entries[key] = entry = len(self.entries)
        if entry >= len(self.first):
            self.first, self.size = np.resize(self.first, 2 * entry), np.resize(self.size, 2 * entry)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.resize(self.flat, 2 * len(self.flat))
        self.first[entry], self.size[entry] = self.used, len(ids)
        self.flat[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return entry

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and the number of ids of each; no special tokens are added."""
        if len(self.entries) > KEPT_WORDS:
            self._forget()
        words = find_words(texts, lower=self.folds_case)
        slots = (words.hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        entry = self.at[slots]
        if len(new := np.flatnonzero(self.keys[slots] != words.hashes)):
            keys, where, back = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            raw, where = words.raw.tobytes(), new[where]
            found = np.array([self._entry(k, raw[s:e]) for k, s, e in zip(keys.tolist(), words.starts[where].tolist(), words.ends[where].tolist())], np.int64)
            entry[new] = found[back]
            free, one = np.unique(slots[where], return_index=True)
            self.keys[free], self.at[free] = keys[one], found[one]
        sizes = self.size[entry]
        done = np.concatenate(([0], np.cumsum(sizes)))
        ids = self.flat[np.repeat(self.first[entry] - done[:-1], sizes) + np.arange(done[-1])]
        return ids, np.diff(done[np.concatenate(([0], np.cumsum(words.counts)))])


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)

"""A quality classifier: histogram gradient-boosted trees over document statistics.

The trees are fitted in numpy on a bounded sample of labelled documents and
flattened into arrays, so whole batches of documents walk them together.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.words import find_words, mix, runs
from dropzone.session import ship_package

STATISTICS = (
    "words", "word_length", "capitals", "digits", "symbols", "exclamations", "other_marks", "beyond_ascii",
    "lines_per_word", "next_word_same", "distinct_words", "repeated_5_words", "long_words",
)
_KINDS = np.full(256, 6, np.uint8)  # of bytes: 0 small letters, 1 capitals, 2 digits, 3 symbols, 4 !, 5 line feeds, 6 other marks, 7 beyond ASCII, 8 space
for _kind, _of in enumerate((range(97, 123), range(65, 91), range(48, 58), b"#*$%&|<>@^~=_\\{}[]", b"!", b"\n", (), range(128, 256), b" \t\r")):
    _KINDS[list(_of)] = _kind


def statistics(texts: pa.Array) -> np.ndarray:
    """STATISTICS of whole texts, one row per text; zeros for null and blank texts."""
    out = []
    for start, n in runs(texts):
        words = find_words(texts.slice(start, n))
        lengths = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in texts.slice(start, n)])
        kinds = np.bincount(np.repeat(np.arange(n) * 9, lengths) + _KINDS[words.raw], minlength=9 * n).reshape(n, 9).astype(float)
        doc = np.repeat(np.arange(n), words.counts)
        of_doc = lambda x, doc=doc, n=n: np.bincount(doc[: len(x)], x, minlength=n)
        salt = mix(doc.astype(np.uint64))
        distinct = lambda h, m, n=n, doc=doc: np.bincount(doc[np.unique(h, return_index=True)[1]], minlength=n) / np.maximum(m, 1)
        size = words.ends - words.starts
        same = np.zeros(len(doc))
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (doc[1:] == doc[:-1])
        fives = words.hashes.copy()
        for k in range(1, 5):
            fives[:-k or None] = mix(fives[:-k or None] + words.hashes[k:]) if k < len(fives) else fives[:-k]
        whole = np.flatnonzero(doc[4:] == doc[:-4]) if len(doc) > 4 else np.zeros(0, np.int64)
        n_fives = np.bincount(doc[whole], minlength=n)
        n_distinct = np.bincount(doc[whole][np.unique(fives[whole] ^ salt[whole], return_index=True)[1]], minlength=n)
        count, chars = np.maximum(words.counts, 1), np.maximum(lengths, 1)
        out.append(np.column_stack([
            words.counts, of_doc(size.astype(float)) / count, *(kinds[:, [1, 2, 3, 4, 6, 7]] / chars[:, None]).T, kinds[:, 5] / count,
            of_doc(same) / count, distinct(words.hashes ^ salt, words.counts) * np.sqrt(count), 1 - n_distinct / np.maximum(n_fives, 1) * (n_fives > 0) - (n_fives == 0),
            of_doc((size > 20).astype(float)) / count,
        ]))
    return np.concatenate(out) if out else np.zeros((0, len(STATISTICS)))


@dataclass
class Trees:
    """Complete binary trees of one depth: node k has the children 2k+1 and 2k+2."""

    start: float
    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray  # go right if above
    leaf: np.ndarray  # trees x leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The chance of label 1 for each row."""
        total, row = np.full(len(x), self.start), np.arange(len(x))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[row, feature[node]] > limit[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15, least: float = 2.0) -> Trees:
    """Boost ``trees`` trees on the logistic loss, splitting at edges of ``bins`` quantile bins."""
    inner, leaves = 2**depth - 1, 2**depth
    chance = (y.sum() + 1) / (len(y) + 2)
    model = Trees(float(np.log(chance / (1 - chance))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, leaves)))
    if len(np.unique(y)) < 2:
        return model
    edges = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0)
    cells = np.stack([np.searchsorted(edges[:, f], x[:, f], side="left") for f in range(x.shape[1])], 1)
    flat = cells + np.arange(x.shape[1]) * bins
    total, per_node = np.full(len(y), model.start), x.shape[1] * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            at = ((node - first)[:, None] * per_node + flat).ravel()
            g, h = (np.bincount(at, np.repeat(v, x.shape[1]), width * per_node).reshape(width, x.shape[1], bins).cumsum(2) for v in (slope, weight))
            all_g, all_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
            gain[(h < least) | (all_h - h < least)] = 0
            gain = gain[:, :, :-1].reshape(width, -1)
            best = gain.argmax(1)
            feature, cell = best // (bins - 1), best % (bins - 1)
            split = gain[np.arange(width), best] > 1e-6
            model.feature[t, first : first + width] = feature
            model.limit[t, first : first + width] = np.where(split, edges[cell, feature], np.inf)
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.limit[t, node])
        leaf = node - inner
        model.leaf[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, weight, leaves) + 1)
        total += model.leaf[t, leaf]
    return model


def fit_quality(documents: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> Trees:
    """Fit on documents labelled 0 or 1.

    ``labels`` needs doc_id and label; null labels are left out, and repeated
    ids count once.  At most ``most_rows`` labels are used, picked by a hash of
    their ids.  Without labels, or with one kind only, every text gets the
    same score.
    """
    ship_package(documents.sparkSession)
    known = labels.where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.max("label").alias("label"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    measured = F.arrow_udf(lambda texts: pa.array(list(statistics(texts)), pa.list_(pa.float64())), "array<double>")
    # The sample's size is bounded, so it can go to every task.
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").limit(most_rows).select("label", measured("text").alias("x")).toPandas()
    x = np.array(rows["x"].tolist(), float).reshape(len(rows), len(STATISTICS))
    return fit_trees(x, rows["label"].to_numpy(float))


def quality_score(text: Column | str, model: Trees) -> Column:
    """The chance (0 to 1) that a whole text is good; null and empty texts get one too."""
    return F.arrow_udf(lambda texts: pa.array(model.predict(statistics(texts)), pa.float64()), "double")(text)

"""Language of whole texts: nearest of several TF-IDF centroids per language."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dropzone.llm.words import find_words, mix, runs
from dropzone.session import ship_package

BUCKETS = 4096
UNDETERMINED = "und"
# Documents to learn a language from, if it has as many.
LEAST_ROWS = 10


def gram_counts(texts: pa.Array) -> np.ndarray:
    """How often hashed 2- and 3-grams of bytes occur in words, per text.

    A-Z are folded; bytes that are neither letters nor beyond ASCII end a gram.
    """
    words = find_words(texts, lower=True)
    lengths = np.array([len(x.as_buffer()) if x.is_valid else 0 for x in texts])
    raw = words.raw.astype(np.uint64)
    raw[(raw < 97) | ((raw > 122) & (raw < 128))] = 32
    doc = np.repeat(np.arange(len(texts)), lengths)
    out = np.zeros(len(texts) * BUCKETS, np.float32)
    for size in (2, 3):
        if len(raw) < size:
            continue
        code = sum(raw[k : len(raw) - size + 1 + k] << np.uint64(8 * k) for k in range(size))
        whole = doc[: len(code)] == doc[size - 1 :]
        if size == 3:
            whole &= raw[1:-1] != 32
        else:
            whole &= (raw[1:] != 32) | (raw[:-1] != 32)
        bucket = (mix(code[whole]) >> np.uint64(52)).astype(np.int64)
        out += np.bincount(doc[: len(code)][whole] * BUCKETS + bucket, minlength=len(out))
    return out.reshape(len(texts), BUCKETS)


@dataclass
class Centroids:
    languages: list[str]  # of each centroid
    idf: np.ndarray
    centres: np.ndarray  # unit length, one row each
    radius: np.ndarray  # the least cosine at which a text still belongs

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        weighted = np.log1p(counts) * self.idf
        return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)

    def nearest(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cosine = self.vectors(counts) @ self.centres.T
        best = cosine.argmax(1)
        return best, np.clip(cosine[np.arange(len(best)), best], 0, 1)


def fit_languages(documents: DataFrame, most_rows: int = 6000, per_language: int = 3, strays: float = 0.002) -> Centroids:
    """Learn ``per_language`` centroids for each value of ``lang``.

    Uses text and non-null lang of at most about ``most_rows`` documents,
    spread evenly over the languages and picked by a hash of the text; of more
    where that would leave a language less than LEAST_ROWS.  A
    centroid's radius leaves out the share ``strays`` of its own texts.  With
    nothing to learn from, every text is ``und``.
    """
    ship_package(documents.sparkSession)
    known = documents.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return Centroids([UNDETERMINED], np.ones(BUCKETS), np.zeros((1, BUCKETS), np.float32), np.full(1, np.inf))
    each = max(most_rows / len(sizes), LEAST_ROWS)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    counted = F.arrow_udf(_count_bytes, "binary")
    rows = known.where(luck < F.coalesce(share[F.col("lang")], F.lit(0.0))).limit(math.ceil(2 * each * len(sizes))).select("lang", counted("text").alias("x")).toPandas()
    rows = rows.sort_values(["lang", "x"], ignore_index=True)
    counts = np.frombuffer(b"".join(rows["x"]), np.uint16).reshape(-1, BUCKETS).astype(np.float32)
    model = Centroids([], np.log((len(counts) + 1) / ((counts > 0).sum(0) + 1)) + 0.1, np.zeros((0, BUCKETS)), np.zeros(0))
    for lang in rows["lang"].unique():
        own = model.vectors(counts[(rows["lang"] == lang).to_numpy()])
        centres = _cluster(own, per_language)
        cosine = own @ centres.T
        nearest = cosine.argmax(1)
        for k in np.unique(nearest):
            model.languages.append(lang)
            model.centres = np.vstack([model.centres, centres[k]])
            model.radius = np.append(model.radius, np.quantile(cosine[nearest == k, k], strays))
    model.centres = model.centres.astype(np.float32)
    return model


def _count_bytes(texts: pa.Array) -> pa.Array:
    out = []
    for start, n in runs(texts, rows=256):
        out += [x.tobytes() for x in np.minimum(gram_counts(texts.slice(start, n)), 65535).astype(np.uint16)]
    return pa.array(out, pa.binary())


def _cluster(x: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Unit centroids of unit vectors: start far apart, then reassign and average."""
    centres = x.mean(0, keepdims=True)
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(1).argmin()]])
    for _ in range(rounds):
        nearest = (x @ centres.T).argmax(1)
        centres = np.stack([x[nearest == j].mean(0) if (nearest == j).any() else centres[j] for j in range(len(centres))])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-9)
    return centres


def identify_language(text: Column | str, model: Centroids) -> Column:
    """A struct of ``lang``, ``score`` and ``rejected`` for each whole text.

    ``lang`` is that of the nearest centroid and ``score`` its cosine (0 to 1).
    ``rejected`` is true if the text lies outside that centroid's radius, as
    texts of other languages do.  Null texts and texts without a letter are
    ``und`` with score 0, and rejected.
    """

    def run(texts: pa.Array) -> pa.Array:
        langs, scores, rejected = [], [], []
        for start, n in runs(texts, rows=256):
            part = texts.slice(start, n)
            best, cosine = model.nearest(gram_counts(part))
            for x, k, c in zip(part, best, cosine.tolist()):
                letters = x.is_valid and any(map(str.isalpha, x.as_py()))
                langs.append(model.languages[k] if letters else UNDETERMINED)
                scores.append(c if letters else 0.0)
                rejected.append(not letters or c < model.radius[k])
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())], ["lang", "score", "rejected"])

    return F.arrow_udf(run, "lang string, score double, rejected boolean")(text)

"""Log-likelihood of whole documents under a recurrent language model.

A gated recurrent network reads all words before and predicts the class of the
next word, and then the word among the frequent ones of its class.  The rare
words of a class are predicted together and share that probability by their
counts.  Both the network and the counts learn from all training documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropzone.llm.recurrent import Network, Trainer, log_likelihoods, new_network
from dropzone.llm.words import Words, find_words, mix, runs, written
from dropzone.session import ship_package

# Classes: the end of a text, the most frequent words one by one, and the rest by their last two bytes.
END, OWN_CLASS, ENDINGS = 0, 31, 48
# So many words, the most frequent ones, are known to the network one by one.
LEARNED = 8192
# Frequent words in one class at most.
CLASS = 128
HIDDEN = 16
# The network is fitted in so many rounds, each with its own share of the documents, and its weights are averaged after each.
ROUNDS = 4
# Bytes of text for each task that counts or scores, and for each that fits the network, at least.
TASK, FITTING_TASK = 12_000_000, 48_000_000
# Frequent words are counted in place, in a table of so many slots; others are shuffled.
SLOTS = 1 << 19
# Words of one task that the network reads together.
TOGETHER = 6_000_000
_END_KEY = 1  # stands for the end of a text among word hashes


def _endings(words: Words) -> np.ndarray:
    """The class of each word by its last two bytes."""
    last, prior = words.raw[words.ends - 1].astype(np.uint64), words.raw[np.maximum(words.ends - 2, words.starts)].astype(np.uint64)
    return (mix(last * np.uint64(256) + prior) % np.uint64(ENDINGS)).astype(np.int16)


def _slots(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The slot of each word in a table of hashes, or -1."""
    slot = (hashes & np.uint64(SLOTS - 1)).astype(np.int64)
    return np.where(keys[slot] == hashes, slot, -1)


def _likely_frequent(texts: pa.Array) -> np.ndarray:
    """A table of the most frequent words of some texts: each slot holds one word's hash, or 0."""
    found = [find_words(texts.slice(start, n), lower=True).hashes for start, n in runs(texts)]
    hashes, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
    hashes = hashes[np.argsort(counts, kind="stable")]
    keys = np.zeros(SLOTS, np.uint64)
    keys[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)] = hashes  # the most frequent word of a slot comes last
    return keys


@dataclass
class Vocabulary:
    """The network's words, class by class: END, frequent words alone, then each ending's rare words as one and its frequent words.

    Endings of many frequent words have several classes, so that none is large.
    """

    hashes: np.ndarray  # of the frequent words, sorted
    ids: np.ndarray  # of the same words
    rare: np.ndarray  # the id that stands for each ending's rare words
    first: np.ndarray  # of each class, and past the last one
    counts: np.ndarray  # of each id in the training documents
    room: np.ndarray  # log10 of each id's smoothed count

    def encode(self, words: Words) -> np.ndarray:
        out = self.rare[_endings(words)]
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, words.hashes), len(self.hashes) - 1)
            out = np.where(self.hashes[at] == words.hashes, self.ids[at], out)
        return out.astype(np.int16)


def _vocabulary(words: np.ndarray, counts: np.ndarray, endings: np.ndarray, ends: int, sums: np.ndarray, distinct: np.ndarray) -> Vocabulary:
    """Lay out frequent words, given with the most frequent first; ``sums`` and ``distinct`` count all words of each ending."""
    own = min(OWN_CLASS, len(words))
    order = np.append(np.arange(own), own + np.argsort(endings[own:], kind="stable"))
    words, counts, endings = words[order], counts[order], endings[order]
    before = np.searchsorted(endings[own:], np.arange(ENDINGS + 1))
    rare = 1 + own + before[:-1] + np.arange(ENDINGS)  # an ending begins with its rare words
    ids = np.arange(1, len(words) + 1)
    ids[own:] += endings[own:] + 1
    nth = np.arange(len(words) - own) - before[endings[own:]]
    further = ids[own:][(nth > 0) & (nth % CLASS == 0)]
    first = np.concatenate((np.arange(own + 1), np.sort(np.append(rare, further)), [1 + len(words) + ENDINGS]))
    others, kinds = sums - np.bincount(endings, counts, ENDINGS), distinct - np.bincount(endings, minlength=ENDINGS)
    total = np.zeros(first[-1])
    total[END], total[ids], total[rare] = ends, counts, others
    room = np.log10(total + 0.1)
    room[rare] = np.log10(others + 0.1 * (kinds + 1))
    by_hash = np.argsort(words)
    return Vocabulary(words[by_hash], ids[by_hash], rare, first, total, room)


def _fit(documents: DataFrame, vocabulary: Vocabulary) -> Network:
    """Fit the network to all documents, each read once: in each round every task goes on from the same weights with its own texts."""
    context = documents.sparkSession.sparkContext
    net = new_network(vocabulary.first, HIDDEN, vocabulary.counts)
    for k in range(ROUNDS):
        shared = context.broadcast((vocabulary, net))

        def learn(batches: Iterator[pa.RecordBatch], shared=shared, rate=0.01 * 0.1 ** (k / (ROUNDS - 1))) -> Iterator[pa.RecordBatch]:
            """How one task's texts change the weights, and how often each word was there."""
            vocabulary, old = shared.value
            trainer = Trainer(deepcopy(old), END, rate)
            seen, held, read = np.zeros(vocabulary.first[-1], np.int64), [], 0

            def flush() -> None:
                words = np.concatenate(held)
                seen[:] += np.bincount(words, minlength=len(seen))
                trainer.learn(words)

            for batch in batches:
                for start, n in runs(batch.column("text")):
                    words = find_words(batch.column("text").slice(start, n), lower=True)
                    held.append(np.insert(vocabulary.encode(words), np.cumsum(words.counts), END))
                    read += len(held[-1])
                    if read >= TOGETHER:
                        flush()
                        held, read = [], 0
            if held:
                flush()
            if seen.any():
                change = np.concatenate([(new - w).ravel() for new, w in zip(trainer.net.weights(), old.weights())])
                yield pa.RecordBatch.from_pydict({"seen": [seen.tobytes()], "change": [change.astype(np.float16).tobytes()]})

        def add(sums, row):
            """Input weights of a word count as often as it was read, all others by the words of the task."""
            seen, change = np.frombuffer(row["seen"], np.int64), np.frombuffer(row["change"], np.float16).astype(np.float32)
            inputs = len(seen) * 3 * HIDDEN
            change[:inputs] *= np.repeat(seen, 3 * HIDDEN)
            change[inputs:] *= seen.sum()
            return sums[0] + seen, sums[1] + change

        share = documents.where(F.pmod("key", F.lit(ROUNDS)) == k).select("text")
        changes = share.mapInArrow(learn, "seen binary, change binary").rdd
        seen, change = changes.treeAggregate((0, 0), add, lambda a, b: (a[0] + b[0], a[1] + b[1]), depth=3)
        if np.any(seen):
            change[: net.inputs.size] /= np.repeat(np.maximum(seen, 1), 3 * HIDDEN)
            change[net.inputs.size :] /= seen.sum()
            at = 0
            for w in net.weights():
                w += change[at : at + w.size].reshape(w.shape)
                at += w.size
    return net


def score_documents(documents: DataFrame, sample_bytes: int = 8_000_000) -> DataFrame:
    """Score every whole text.

    ``documents`` needs doc_id, text and a boolean ``learn``, which marks the
    documents to learn from.  Returns doc_id, learn, n_tokens (words and one
    end), n_known (tokens seen in training), train_tokens, ``base_score`` (log10
    probability under smoothed word counts) and ``score`` (log10 probability
    under the model).  A-Z count as a-z.

    Counts and network cover all training documents.  About ``sample_bytes`` of
    them tell which words to count in place, which saves time and changes no
    count.  Null and empty texts are an end alone; repeated rows are scored, and
    counted, each time.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("learn", F.lit(False)).alias("learn")
    ).withColumn("key", F.xxhash64("text", "doc_id"))
    bytes_of = F.octet_length("text")
    size, everything = (x or 0 for x in documents.agg(F.sum(F.when(F.col("learn"), bytes_of)), F.sum(bytes_of)).first())
    # Every task hands on a table of words or weights, so small partitions share one.
    documents = documents.coalesce(math.ceil(everything / TASK) or 1)
    luck = F.pmod(F.xxhash64("text"), F.lit(1 << 40)) / float(1 << 40)
    sample = documents.where("learn").where(luck < sample_bytes / max(size, 1)).select("text").limit(sample_bytes // 100).toArrow()
    keys = _likely_frequent(pa.chunked_array(sample["text"]).combine_chunks() if len(sample) else pa.array([], pa.string()))
    shared = spark.sparkContext.broadcast(keys)  # of fixed size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of frequent words, once per task, and every other word of every text."""
        keys = shared.value
        seen, ends = np.zeros(SLOTS, np.int64), 0
        kinds = np.zeros(SLOTS, np.int16)

        def rows(word, key, n, learn, kind) -> pa.RecordBatch:
            columns = [(word.astype(np.int64), pa.int64()), (key, pa.int64()), (n, pa.int64()), (learn, pa.bool_()), (kind, pa.int16())]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["word", "key", "n", "learn", "class"])

        for batch in batches:
            for start, n in runs(batch.column("text")):
                part = batch.slice(start, n)
                words = find_words(part.column("text"), lower=True)
                doc = np.repeat(np.arange(n), words.counts)
                learn = part.column("learn").to_numpy(zero_copy_only=False)
                slot, kind = _slots(keys, words.hashes), _endings(words)
                ends += int(learn.sum())
                counted = slot[(slot >= 0) & learn[doc]]
                seen += np.bincount(counted, minlength=SLOTS) if len(counted) else 0
                kinds[slot[slot >= 0]] = kind[slot >= 0]
                rare = np.flatnonzero(slot < 0)
                _, one, times = np.unique(words.hashes[rare] ^ mix(doc[rare].astype(np.uint64)), return_index=True, return_counts=True)
                one = rare[one]
                yield rows(words.hashes[one], part.column("key").to_numpy()[doc[one]], times, learn[doc[one]], kind[one])
        used = np.flatnonzero(seen)
        yield rows(keys[used], np.zeros(len(used), np.int64), seen[used], np.full(len(used), None), kinds[used])
        yield rows(np.array([_END_KEY]), np.zeros(1, np.int64), np.array([ends]), np.array([None]), np.array([-1], np.int16))

    found = written(documents.select("text", "key", "learn").mapInArrow(count, "word long, key long, n long, learn boolean, class short"), "words")
    # Rows without a "learn" are sums over training documents.
    totals = found.groupBy("word").agg(F.sum(F.when(F.coalesce("learn", F.lit(True)), F.col("n")).otherwise(0)).alias("c"), F.min("class").alias("class"))
    totals = written(totals.where("c > 0"), "counts")
    by_class = {r["class"]: (r["c"], r["v"]) for r in totals.groupBy("class").agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("v")).collect()}
    tokens, distinct = sum(c for c, _ in by_class.values()), sum(v for _, v in by_class.values())
    common = totals.join(found.where("learn is null").select("word").distinct(), "word").select("word", "c").toArrow()  # at most SLOTS rows
    seen = dict(zip(common["word"].to_pylist(), common["c"].to_pylist()))
    counts = np.array([seen.get(k, 0) for k in keys.astype(np.int64).tolist()], np.int64)
    top = totals.where("class >= 0").orderBy(F.desc("c"), "word").limit(LEARNED).toArrow()
    top = [top[c].to_numpy() for c in ("word", "c", "class")]
    sums, kinds = (np.array([by_class.get(k, (0, 0))[i] for k in range(ENDINGS)]) for i in (0, 1))
    vocabulary = _vocabulary(top[0].astype(np.uint64), top[1], top[2].astype(np.int64), seen.get(_END_KEY, 0), sums, kinds)
    tables = spark.sparkContext.broadcast((counts, vocabulary, _fit(documents.where("learn").coalesce(math.ceil(size / FITTING_TASK) or 1), vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the network and the frequent words say of each text."""
        keys, (counts, vocabulary, net) = shared.value, tables.value
        room, ends = vocabulary.room, vocabulary.counts[END]
        weight, known = np.log10(counts + 0.1), counts > 0
        held, sequences, read = [], [], 0

        def result() -> pa.RecordBatch:
            likely = log_likelihoods(net, sequences, END) / np.log(10)
            ids = pa.concat_arrays([h[0] for h in held]), pa.concat_arrays([h[1] for h in held]), pa.concat_arrays([h[2] for h in held])
            n, k, w, lost = (np.concatenate([h[i] for h in held]) for i in range(3, 7))
            return pa.RecordBatch.from_arrays([*ids, *map(pa.array, (n, k, w, likely - lost))], names=["doc_id", "key", "learn", "n_tokens", "n_known", "weight", "model"])

        for batch in batches:
            for start, n in runs(batch.column("text")):
                part = batch.slice(start, n)
                words = find_words(part.column("text"), lower=True)
                doc = np.repeat(np.arange(n), words.counts)
                slot, ids = _slots(keys, words.hashes), vocabulary.encode(words)
                add = lambda x, doc=doc, n=n: np.bincount(doc, x, minlength=n)
                held.append((
                    part.column("doc_id"), part.column("key"), part.column("learn"), words.counts + 1,
                    add((slot >= 0) & known[slot]).astype(np.int64) + int(ends > 0),
                    add(np.where(slot >= 0, weight[slot], 0)) + np.log10(ends + 0.1), add(room[ids]) + room[END],
                ))
                sequences += [np.append(s, np.int16(END)) for s in np.split(ids, np.cumsum(words.counts)[:-1])]
                read += len(doc)
                if read >= TOGETHER:
                    yield result()
                    held, sequences, read = [], [], 0
        if held:
            yield result()

    scored = documents.select("doc_id", "key", "learn", "text").mapInArrow(
        score, "doc_id long, key long, learn boolean, n_tokens long, n_known long, weight double, model double"
    )
    rare = found.where("learn is not null").join(totals.select("word", "c"), "word", "left").select("key", "n", F.coalesce("c", F.lit(0)).alias("c"))
    rare = rare.groupBy("key").agg(F.sum(F.log10(F.col("c") + 0.1) * F.col("n")).alias("rare_weight"), F.sum(F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("rare_known"))
    # Rows alike in id and text share a key, and so their sums.
    scored = written(scored, "scored")
    copies = scored.groupBy("key").agg(F.count(F.lit(1)).alias("copies"))
    rare = rare.join(copies, "key")
    share = lambda c: F.coalesce(F.col(c) / F.col("copies"), F.lit(0))
    weight = F.col("weight") + share("rare_weight")
    return scored.join(rare, "key", "left").select(
        "doc_id", "learn", "n_tokens", (F.col("n_known") + share("rare_known")).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * float(np.log10(tokens + 0.1 * (distinct + 1)))).alias("base_score"), (weight + F.col("model")).alias("score"),
    )

"""Approximate nearest neighbours over sharded, robust-pruned directed graphs.

Each shard of vectors gets a graph.  Greedy searches on the unfinished graph
propose a vector's neighbours, and relaxed distance pruning keeps those that
lead in different directions.  A query runs a beam search on every shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dropzone.llm.words import written
from dropzone.session import ship_package

# Vectors per shard, and queries that visit a shard together.
SHARD, QUERIES = 8192, 4096
DEGREE, BEAM, RELAXED = 32, 64, 1.2
# Random links each vector has besides: they lead out of groups so dense that near neighbours fill every other link.
RANDOM_LINKS = 8


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between rows of a and the rows of b that belong to each: (n, d), (n, m, d) -> (n, m)."""
    return ((b - a[:, None, :]) ** 2).sum(2)


def beam_search(x: np.ndarray, graph: np.ndarray, entry: int, queries: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest rows of x found for each query, nearest first, with squared distances.

    ``graph`` holds each row's neighbours, padded with -1.  All queries walk
    together; each expands its ``step`` nearest rows until none is left.
    """
    n, every = len(queries), np.arange(len(queries))[:, None]
    found, far = np.full((n, beam), -1), np.full((n, beam), np.inf, x.dtype)
    found[:, 0], far[:, 0] = entry, ((queries - x[entry]) ** 2).sum(1)
    done, seen = np.ones((n, beam), bool), np.zeros((n, len(x) + 1), bool)
    done[:, 0], seen[:, entry], seen[:, -1] = False, True, True
    while not done.all():
        order = np.argsort(done, axis=1, kind="stable")[:, :step]  # the nearest not expanded yet
        nodes = np.where(done[every, order], -1, found[every, order])
        done[every, order] = True
        near = np.where(nodes[:, :, None] >= 0, graph[nodes], -1).reshape(n, -1)
        near.sort(axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
        near[seen[every, near]] = -1
        seen[every, near] = True
        away = np.where(near >= 0, squared(queries, x[near]), np.inf)
        found, far, done = np.hstack([found, near]), np.hstack([far, away]), np.hstack([done, near < 0])
        keep = np.argsort(far, axis=1, kind="stable")[:, :beam]
        found, far, done = found[every, keep], far[every, keep], done[every, keep]
        done |= ~np.isfinite(far)
    return found, far


def robust_prune(x: np.ndarray, rows: np.ndarray, candidates: np.ndarray, degree: int, relaxed: float) -> np.ndarray:
    """At most ``degree`` neighbours for each row, from its candidates (padded with -1).

    The nearest candidate stays.  It rules out those that are nearer to it, by
    the factor ``relaxed``, than to the row; and so on with the next nearest.
    """
    every = np.arange(len(rows))
    candidates = np.sort(candidates, axis=1)
    candidates[:, 1:][candidates[:, 1:] == candidates[:, :-1]] = -1
    candidates[candidates == rows[:, None]] = -1
    points = x[candidates]
    away = np.where(candidates >= 0, squared(x[rows], points), np.inf)
    norms = (points**2).sum(2)
    between = norms[:, :, None] + norms[:, None, :] - 2 * points @ points.transpose(0, 2, 1)
    out, left = np.full((len(rows), degree), -1), away.copy()
    for k in range(degree):
        best = left.argmin(1)
        live = np.isfinite(left[every, best])
        if not live.any():
            break
        out[live, k] = candidates[every, best][live]
        left[relaxed**2 * between[every, best] <= away] = np.inf
        left[every, best] = np.inf
    return out


def build_graph(x: np.ndarray, degree: int = DEGREE, beam: int = BEAM, relaxed: float = RELAXED, seed: int = 0) -> tuple[np.ndarray, int]:
    """Each row's neighbours (padded with -1), and the row where searches start."""
    random, n = np.random.default_rng(seed), len(x)
    entry = int(((x - x.mean(0)) ** 2).sum(1).argmin())
    graph = np.full((n, degree + RANDOM_LINKS), -1)
    if n > 1:
        graph[:, degree:] = (np.arange(n)[:, None] + random.integers(1, n, (n, RANDOM_LINKS))) % n
    for factor in (1.0, relaxed):
        for rows in np.array_split(random.permutation(n), -(-n // 512)):
            proposed = beam_search(x, graph, entry, x[rows], beam)[0]
            graph[rows, :degree] = robust_prune(x, rows, np.hstack([proposed, graph[rows]]), degree, factor)
            source, to = np.repeat(rows, degree), graph[rows, :degree].ravel()
            source, to = source[to >= 0], to[to >= 0]
            order = np.argsort(to, kind="stable")
            ends, first, count = np.unique(to[order], return_index=True, return_counts=True)
            back = np.full((len(ends), min(count.max(initial=0), 2 * degree)), -1)  # edges back, those of this batch
            place = np.arange(len(order)) - np.repeat(first, count)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(ends)), count)[fits], place[fits]] = source[order][fits]
            for part in np.array_split(np.arange(len(ends)), -(-len(ends) // 1024) or 1):
                if len(part):
                    graph[ends[part], :degree] = robust_prune(x, ends[part], np.hstack([graph[ends[part]], back[part]]), degree, factor)
    return graph, entry


def _usable(vector: Column, dimensions: int) -> Column:
    bad = F.exists(vector, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return (F.size(vector) == dimensions) & ~bad & F.exists(vector, lambda v: v != 0)


def nearest(vectors: DataFrame, queries: Column, k: int = 10) -> DataFrame:
    """The ``k`` nearest other vectors found for each row that ``queries`` selects.

    ``vectors`` needs vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, the Euclidean distance in double precision; ties go to
    the smaller vec_id.  Vectors that are null, all zero or of another length
    than most, or that hold null or non-finite values, take no part, nor do
    rows without a vec_id.  Equal vectors are indexed once, with the k + 1
    smallest of their ids, so any number of copies gives exact ties.  Repeated
    rows count once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), "embedding", queries.alias("asks"))
    usual = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    vectors = vectors.where(_usable(F.col("embedding"), usual["n"] if usual else 0)).withColumn("embedding", F.col("embedding").cast("array<double>"))
    few = F.dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id")) <= k + 1
    points = written(vectors.select("embedding", "vec_id").withColumn("few", few).where("few").groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")), "points")
    asking = written(vectors.where("asks").select("vec_id", "embedding").distinct(), "queries")
    shards, blocks = (max(1, -(-df.count() // size)) for df, size in ((points, SHARD), (asking, QUERIES)))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(rows["embedding"])
        graph, entry = build_graph(x.astype(np.float32))
        ids, sizes = np.concatenate(rows["ids"].to_list()).astype(np.int64), rows["ids"].str.len().to_numpy(np.int64)
        packed = [v.tobytes() for v in (x, graph.astype(np.int32), ids, sizes)]
        return pd.DataFrame([(rows["shard"].iloc[0], entry, *packed)], columns=["shard", "entry", "x", "graph", "ids", "sizes"])

    index = points.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards))).groupBy("shard").applyInPandas(
        build, "shard long, entry long, x binary, graph binary, ids binary, sizes binary"
    )
    index = written(index, "graphs")

    def search(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        if not len(shard) or not len(asked):
            return out
        one = shard.iloc[0]
        sizes, ids = np.frombuffer(one["sizes"], np.int64), np.frombuffer(one["ids"], np.int64)
        x = np.frombuffer(one["x"]).reshape(len(sizes), -1)
        graph, first = np.frombuffer(one["graph"], np.int32).reshape(len(sizes), -1), np.cumsum(sizes) - sizes
        return pd.concat([out, *_answers(x, graph, int(one["entry"]), ids, first, sizes, asked, k)], ignore_index=True)

    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    asked = asking.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks))).withColumn("shard", everywhere(shards))
    found = (
        index.withColumn("block", everywhere(blocks)).groupBy("shard", "block")
        .cogroup(asked.groupBy("shard", "block"))
        .applyInPandas(search, "query_id long, vec_id long, score double")
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _answers(x, graph, entry, ids, first, sizes, asked: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k nearest ids of one shard for each query, in parts."""
    rough = x.astype(np.float32)
    for start in range(0, len(asked), 512):
        part = asked.iloc[start : start + 512]
        q = np.stack(part["embedding"])
        rows = beam_search(rough, graph, entry, q.astype(np.float32), 2 * BEAM)[0][:, : k + 8]
        score = np.where(rows >= 0, np.sqrt(squared(q, x[rows])), np.inf)
        query, at = np.nonzero(np.isfinite(score))
        row = rows[query, at]
        many = sizes[row]
        member = np.repeat(first[row] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        out = pd.DataFrame({"query_id": np.repeat(part["vec_id"].to_numpy()[query], many), "vec_id": ids[member], "score": np.repeat(score[query, at], many)})
        out = out[out["query_id"] != out["vec_id"]].sort_values(["query_id", "score", "vec_id"])
        yield out.groupby("query_id").head(k)

import numpy as np
from pyspark.sql import functions as F

from dropzone.llm.graph_search import nearest


def test_recall_ties_and_odd_vectors(spark):
    random = np.random.default_rng(0)
    x = random.normal(size=(1500, 8)).astype(np.float32)
    x[100:400] = x[100] + 1e-3 * random.normal(size=(300, 8))  # a dense group
    x[500:530] = x[500]  # copies
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5100, [0.0] * 8), (5200, [float("nan")] * 8), (5300, [1.0]), (5400, [None] * 8), (None, [1.0] * 8), rows[3]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = nearest(frame, F.col("vec_id") % 50 == 0).toPandas()
    assert set(found["query_id"]) == set(range(0, 1500, 50))
    hits = 0
    for query, g in found.groupby("query_id"):
        far = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(1))
        far[query] = np.inf
        best = np.lexsort((np.arange(len(x)), far))[:10]
        g = g.sort_values("rank")
        assert g["rank"].tolist() == list(range(1, 11)) and np.allclose(g["score"], far[g["vec_id"]])
        hits += len(set(best) & set(g["vec_id"]))
    assert hits >= 0.95 * 300
    assert found[found["query_id"] == 500].sort_values("rank")["vec_id"].tolist() == list(range(501, 511))
    assert nearest(frame.limit(0), F.lit(True)).count() == 0

"""Path spelling: root normalisation, containment, and partition folder names."""

import os

from dropzone import fsutil
from dropzone.operators.receipts import partition_folder


def test_roots_are_spelled_like_spark_paths():
    assert fsutil.locate("/a/b/").uri == "file:/a/b"
    assert fsutil.locate("file:///a//b").uri == "file:/a/b"
    assert fsutil.locate("file:/a/b").uri == "file:/a/b"
    assert fsutil.locate("s3a://bucket/x/").uri == "s3a://bucket/x"
    assert fsutil.locate("hdfs://nn:8020/in").uri == "hdfs://nn:8020/in"
    assert fsutil.locate("rel").uri == "file:" + os.path.abspath("rel")


def test_inside_means_equal_or_below_never_a_name_prefix():
    assert fsutil.is_inside("/in/out", "/in")
    assert fsutil.is_inside("/in/", "/in")
    assert not fsutil.is_inside("/inbox", "/in")
    assert not fsutil.is_inside("s3a://b/in/x", "/in")
    assert fsutil.is_inside("file:///in/x", "/in")


def test_local_paths_from_uris():
    assert fsutil.local_path("file:/a b/c") == "/a b/c"
    assert fsutil.local_path("file:///a/c") == "/a/c"
    assert fsutil.local_path("/plain") == "/plain"
    assert fsutil.local_path("s3a://b/k") is None


def test_partition_folders_match_what_spark_writes(spark, tmp_path):
    values = ["scheduled__2026-11-07T02:30:00+00:00_1", "a b%c=d[e]f^g{h}?", "é/ü#'*\\x"]
    out = str(tmp_path / "t")
    spark.createDataFrame([(v, 1) for v in values], "run_id string, n int").write.partitionBy("run_id").parquet(out)
    written = {os.path.join(out, d) for d in os.listdir(out) if d.startswith("run_id=")}
    assert written == {partition_folder(out, "run_id", v) for v in values}


def test_io_map_keeps_order_on_both_paths():
    items = list(range(100))
    assert fsutil.io_map(lambda x: x * x, items, remote=False) == [x * x for x in items]
    assert fsutil.io_map(lambda x: x * x, items, remote=True) == [x * x for x in items]

"""Table functions on small rows built here, odd ones included, against
brute-force Python versions of the same rules."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropzone.functions import paths as P
from dropzone.operators.upsert import compact, read_keyed, upsert
from dropzone.plans import inventory, polls


def files_df(spark, rels):
    rows = [(f"file:/srv/landing/inbox/{r}", r, len(r), dt.datetime(2026, 11, 1)) for r in rels]
    return spark.createDataFrame(rows, "path string, rel_path string, length long, modification_time timestamp")


NAMES = ["a/b.csv", "x y.txt", "café.txt", "cafe\u0301.txt", "q:1.log", "p+%[1];.dat", "ok-name_1.txt", "tab\tname", "nbsp\u00a0x", "Report.CSV", "a/.env", "a/.upload_7.tmp", "x.csv.gz", "trail.txt ", "noext", "dot."]


def test_awkward_flags_match_a_plain_python_rule(spark):
    allowed = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._-/")
    got = {r.rel_path: r for r in inventory.awkward_names(files_df(spark, NAMES)).collect()}
    for name in NAMES:
        if all(c in allowed for c in name):
            assert name not in got
            continue
        r = got[name]
        assert r.has_space == any(c.isspace() and c not in "\x1c\x1d\x1e\x1f" for c in name)
        assert r.non_ascii == any(ord(c) > 127 for c in name)
        assert r.has_colon == (":" in name)
        assert r.other_special == any(ord(c) < 128 and c not in allowed and c != ":" and not c.isspace() for c in name)


def test_extensions_follow_the_rule(spark):
    got = {r.extension: r.n_files for r in inventory.files_by_extension(files_df(spark, NAMES)).collect()}
    def ext(name):
        base = name.rsplit("/", 1)[-1]
        return base.rsplit(".", 1)[-1].lower() if "." in base[1:] else ""
    want = {}
    for n in NAMES:
        want[ext(n)] = want.get(ext(n), 0) + 1
    assert got == want
    assert want["gz"] == 1 and want["tmp"] == 1 and want[""] == 5 and want["txt "] == 1


def test_case_insensitive_groups_match_brute_force(spark):
    names = ["A/x.TXT", "a/X.txt", "a/x.txt", "café", "cafe\u0301", "CAFÉ", "solo", "Straße", "STRASSE"]
    got = {r.rel_path: r.group_size for r in inventory.case_insensitive_collisions(files_df(spark, names)).collect()}
    fold = lambda s: unicodedata.normalize("NFC", s).lower()
    want = {n: sum(fold(m) == fold(n) for m in names) for n in names}
    assert got == {n: c for n, c in want.items() if c >= 2}


def test_skip_reasons_take_the_first_that_applies(spark):
    rows = [("file:/i/.a/_b", ".a/_b", 0), ("file:/i/_x/y._COPYING_", "_x/y._COPYING_", 3), ("file:/i/z._COPYING_", "z._COPYING_", 0), ("file:/i/e", "e", 0), ("file:/i/ok", "ok", 1)]
    df = spark.createDataFrame(rows, "path string, rel_path string, length long")
    got = {r.rel_path: r.reason for r in inventory.skipped_by_default_scan(df).collect()}
    assert got == {".a/_b": "hidden", "_x/y._COPYING_": "underscore", "z._COPYING_": "copying", "e": "empty"}


def test_target_path_never_drops_or_doubles_a_separator(spark):
    df = spark.createDataFrame([("a b/c",), ("x:%y",)], "rel_path string")
    for target, prefix in (("out", "out/"), ("out/", "out/"), ("/", "/"), ("s3a://b/k", "s3a://b/k/")):
        got = [r.t for r in df.select(P.target_path(target).alias("t")).collect()]
        assert got == [prefix + "a b/c", prefix + "x:%y"]


def _receipt_rows():
    # Receipts and error texts made up for the test.
    t = dt.datetime(2026, 11, 7, 2, 30)
    s = dt.timedelta(seconds=1)
    return [
        ("r1", "a", "p", 1, None, "t", "moved", None, t),
        ("r1", "a", "p", 1, None, "t", "moved", None, t),  # exact duplicate
        ("r2", "a", "p", 1, None, "t", "already_moved", None, t + s),
        ("r2", "a", "p", 1, None, "t", "failed", "X: y", t + s),
        ("r1", "b", "p", 2, None, "t", "failed", "  PermissionError: [Errno 13] nope", t),
        ("r3", "b", "p", 2, None, "t", "failed", None, t + s),
    ]


RECEIPT_SCHEMA = "run_id string, rel_path string, path string, size_bytes long, modified_at timestamp, target_path string, status string, error string, recorded_at timestamp"


def test_history_upsert_is_idempotent_and_order_free(spark, tmp_path):
    from dropzone.plans.jobs import merge_history, read_history

    df = spark.createDataFrame(_receipt_rows(), RECEIPT_SCHEMA)
    one, two = str(tmp_path / "h1"), str(tmp_path / "h2")
    merge_history(df, one)
    for run in ("r3", "r2", "r1", "r2"):  # run by run, out of order, with a replay
        merge_history(df.where(F.col("run_id") == run), two)
    a = sorted(tuple(r) for r in read_history(spark, one).collect())
    b = sorted(tuple(r) for r in read_history(spark, two).collect())
    assert a == b and len(a) == 4


def test_write_receipts_replaces_a_repeated_run(spark, tmp_path):
    from dropzone.operators.receipts import write_receipts

    df = spark.createDataFrame(_receipt_rows(), RECEIPT_SCHEMA)
    state = str(tmp_path / "s")
    write_receipts(df, state)
    again = write_receipts(df.where(F.col("run_id") == "r1"), state)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in df.collect())


def test_reused_paths_split_runs_of_consecutive_polls(spark):
    rows = [(k, dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 1), "a", "file", 1, None) for k in (1, 2, 3, 7, 8, 8, 12)]
    rows += [(k, dt.datetime(2026, 11, 1), dt.datetime(2026, 11, 1), "b", "file", 1, None) for k in (4, 5)]
    schema = "poll_id long, poll_at timestamp, logged_at timestamp, rel_path string, entry_type string, size_bytes long, modified_at timestamp"
    got = [tuple(r) for r in polls.reused_paths(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("a", 3, 7)]


KV = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])


def _stored(spark, folder):
    return sorted(tuple(r) for r in read_keyed(spark, folder, KV, ["k"], F.col("v")).collect())


def _put(spark, folder, batch, *rows):
    upsert(spark.createDataFrame(rows, KV), folder, ["k"], F.col("v"), batch)


def test_upsert_keeps_the_greatest_order_per_key(spark, tmp_path):
    folder = str(tmp_path / "kv")
    assert _stored(spark, folder) == []
    _put(spark, folder, "1", ("a", 1), ("b", 5), ("b", 4))
    _put(spark, folder, "2", ("a", 3), ("b", 2), ("c", 0), (None, 7))
    _put(spark, folder, "1", ("a", 1), ("b", 5), ("b", 4))  # a replay
    _put(spark, folder, "3")
    rows = read_keyed(spark, folder, KV, ["k"], F.col("v")).collect()
    assert {r.k: r.v for r in rows} == {"a": 3, "b": 5, "c": 0, None: 7} and len(rows) == 4


def test_interrupted_upsert_loses_nothing_and_batches_cost_their_own_size(spark, tmp_path):
    folder = str(tmp_path / "kv")
    _put(spark, folder, "1", *[(f"k{i}", i) for i in range(100)])
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "kv").rglob("*.parquet")}
    broken = spark.createDataFrame([("k1", 500)], KV).withColumn("v", F.raise_error(F.lit("interrupted")).cast("long"))
    with pytest.raises(Exception, match="interrupted"):
        upsert(broken, folder, ["k"], F.col("v"), "2")
    assert _stored(spark, folder) == sorted((f"k{i}", i) for i in range(100))
    _put(spark, folder, "2", ("k1", 500))
    assert dict(_stored(spark, folder))["k1"] == 500
    # Files of other batches are never written again.
    assert all(f.stat().st_mtime_ns == t for f, t in files.items())


def test_compacted_table_takes_later_and_repeated_batches(spark, tmp_path):
    old, new = str(tmp_path / "old"), str(tmp_path / "new")
    _put(spark, old, "1", ("a", 1), ("b", 5))
    _put(spark, old, "2", ("a", 3))
    compact(spark, old, new, KV, ["k"], F.col("v"))
    _put(spark, new, "2", ("a", 3))
    _put(spark, new, "3", ("b", 6))
    assert _stored(spark, new) == [("a", 3), ("b", 6)] and _stored(spark, old) == [("a", 3), ("b", 5)]
    with pytest.raises(ValueError):
        compact(spark, old, new, KV, ["k"], F.col("v"))


LOG = "poll_id long, poll_at timestamp, logged_at timestamp, rel_path string, entry_type string, size_bytes long, modified_at timestamp"


def test_poll_reports_of_an_empty_log_are_empty(spark):
    log = spark.createDataFrame([], LOG)
    for report in (polls.file_presence, polls.ready_files, polls.stuck_files, polls.symlink_entries, polls.new_arrivals):
        assert report(log).collect() == []

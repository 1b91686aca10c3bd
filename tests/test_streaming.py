"""The streaming intake and the streaming poll-log reports."""

import os
import time

from pyspark.sql import functions as F

from dropzone import schemas
from dropzone.operators.receipts import read_runs, receipts_folder
from dropzone.plans import polls
from dropzone.plans.ingest import ingest
from dropzone.streaming import polls as stream_polls
from dropzone.streaming.watch import batch_id_of, watch_and_ingest, watch_directory
from tests.test_intake import make, tree


def receipts(spark, state):
    return read_runs(spark, receipts_folder(state), schemas.MOVER_RECEIPTS)


def test_stream_moves_everything_in_bounded_batches(spark, tmp_path):
    src, dst, state, ckpt = (str(tmp_path / n) for n in ("in", "out", "state", "ckpt"))
    files = {f"p{i % 3}/f{i:03d}.txt": f"{i}\n".encode() for i in range(25)}
    make(src, files)
    old = os.path.join(src, "p0/f000.txt")
    os.utime(old, ns=(10**9, 10**9))  # far older than the rest
    watch_and_ingest(spark, src, dst, state, ckpt, max_files=7).awaitTermination()
    rows = receipts(spark, state).select("rel_path", "status", batch_id_of("run_id").alias("b")).collect()
    assert sorted(r.rel_path for r in rows) == sorted(files)
    assert {r.status for r in rows} == {"moved"}
    sizes = {}
    for r in rows:
        sizes[r.b] = sizes.get(r.b, 0) + 1
    assert max(sizes.values()) <= 7 and sorted(sizes) == list(range(len(sizes)))
    assert tree(dst) == files and tree(src) == {}


def test_restart_delivers_only_new_files_and_ignores_reused_names(spark, tmp_path):
    src, dst, state, ckpt = (str(tmp_path / n) for n in ("in", "out", "state", "ckpt"))
    make(src, {"a.txt": b"first", "b.txt": b"b"})
    watch_and_ingest(spark, src, dst, state, ckpt, max_files=10).awaitTermination()
    first = {r.run_id for r in receipts(spark, state).collect()}
    make(src, {"c.txt": b"c", "a.txt": b"second", "old/late.txt": b"copied in late"})
    month_ago = int((time.time() - 30 * 86400) * 1e9)
    os.utime(os.path.join(src, "old/late.txt"), ns=(month_ago, month_ago))
    watch_and_ingest(spark, src, dst, state, ckpt, max_files=10).awaitTermination()
    new = [r.rel_path for r in receipts(spark, state).where(~F.col("run_id").isin(list(first))).collect()]
    assert sorted(new) == ["c.txt", "old/late.txt"]
    assert tree(src) == {"a.txt": b"second"}
    ingest(spark, src, dst, state, "batch-sweep").count()
    assert tree(dst)["a.txt"] == b"second"


def test_watch_hands_batches_to_a_function(spark, tmp_path):
    src, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    make(src, {f"x{i}": b"1" * (i + 1) for i in range(9)} | {".hidden": b"h", "empty": b""})
    seen = []

    def collect(batch, batch_id):
        seen.extend((r.rel_path, r.size_bytes, batch_id) for r in batch.collect())

    watch_directory(spark, src, ckpt, collect, max_files=4).awaitTermination()
    assert sorted(r[0] for r in seen) == [f"x{i}" for i in range(9)]
    assert all(s == int(rel[1:]) + 1 for rel, s, _ in seen)
    watch_directory(spark, src, ckpt, collect, max_files=4).awaitTermination()
    assert len(seen) == 9


def _log(spark, rows):
    schema = "poll_id long, poll_at timestamp, logged_at timestamp, rel_path string, entry_type string, size_bytes long, modified_at timestamp"
    return spark.createDataFrame(rows, schema)


def _log_rows():
    import datetime as dt

    t0 = dt.datetime(2026, 11, 1)
    m = lambda k: t0 + dt.timedelta(minutes=15 * k)
    rows = []
    for k in range(1, 9):
        rows.append((k, m(k), m(k), "a", "file", 10 * k, m(0)))
        if k % 2:
            rows.append((k, m(k), m(k) + dt.timedelta(hours=5), "b", "file", 5, None))
    rows.append((3, m(3), m(3), "a", "file", 30, m(0)))  # delivered twice
    rows.append((4, m(4), m(4), "l", "symlink", None, None))
    rows.append((8, m(8), m(8), "c", "file", None, None))
    return rows


def test_streamed_poll_reports_equal_batch_reports(spark, tmp_path):
    rows = _log_rows()
    folder = str(tmp_path / "log")
    for i, chunk in enumerate((rows[5:], rows[:5], rows[2:7])):  # out of order, with repeats
        _log(spark, chunk).write.parquet(f"{folder}/part{i}")
    schema = _log(spark, rows).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
    stream_polls.track_first_polls(stream, str(tmp_path / "first"), str(tmp_path / "ck1")).awaitTermination()
    got = {(r.poll_id, r.n_new) for r in stream_polls.new_arrivals(spark, str(tmp_path / "first")).collect()}
    want = {(r.poll_id, r.n_new) for r in polls.new_arrivals(_log(spark, rows)).collect()}
    assert got == want == {(1, 2), (8, 1)}
    stream2 = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)
    stream_polls.track_current_state(stream2, str(tmp_path / "state"), str(tmp_path / "ck2")).awaitTermination()
    state = {r.rel_path: r for r in stream_polls.current_state(spark, str(tmp_path / "state")).collect()}
    assert state["a"].last_poll_id == 8 and state["a"].size_bytes == 80 and state["a"].present_at_end
    assert state["b"].last_poll_id == 7 and not state["b"].present_at_end
    assert state["l"].entry_type == "symlink"


def test_polling_watch_picks_up_new_files(spark, tmp_path):
    src, dst, state, ckpt = (str(tmp_path / n) for n in ("in", "out", "state", "ckpt"))
    make(src, {"first.txt": b"1"})
    query = watch_and_ingest(spark, src, dst, state, ckpt, max_files=10, every="1 second")
    try:
        query.processAllAvailable()
        make(src, {"later/second.txt": b"22"})
        query.processAllAvailable()
    finally:
        query.stop()
    assert tree(dst) == {"first.txt": b"1", "later/second.txt": b"22"} and tree(src) == {}


def test_stream_processes_moved_files_in_every_batch(spark, tmp_path):
    from dropzone.operators.process import LINE_FEED_COUNTS, count_line_feeds
    from dropzone.streaming.watch import processed_folder

    src, dst, state, ckpt = (str(tmp_path / n) for n in ("in", "out", "state", "ckpt"))
    make(src, {f"f{i}": b"\n" * (i + 1) for i in range(5)})
    watch_and_ingest(spark, src, dst, state, ckpt, max_files=2, process=(count_line_feeds, LINE_FEED_COUNTS)).awaitTermination()
    rows = spark.read.parquet(processed_folder(state))
    assert rows.select("run_id").distinct().count() == 3 and rows.count() == 5


def test_stream_records_unmovable_files_and_goes_on(spark, tmp_path):
    src, dst, state, ckpt = (str(tmp_path / n) for n in ("in", "out", "state", "ckpt"))
    outside = tmp_path / "outside"
    make(str(outside), {"t.txt": b"outside"})
    make(src, {"a.txt": b"a"})
    os.symlink(outside / "t.txt", os.path.join(src, "link.txt"))
    watch_and_ingest(spark, src, dst, state, ckpt, max_files=10).awaitTermination()
    make(src, {"b.txt": b"b"})
    watch_and_ingest(spark, src, dst, state, ckpt, max_files=10).awaitTermination()
    got = {r.rel_path: r.status for r in receipts(spark, state).collect()}
    assert got == {"a.txt": "moved", "link.txt": "failed", "b.txt": "moved"}
    assert tree(dst) == {"a.txt": b"a", "b.txt": b"b"} and tree(str(outside)) == {"t.txt": b"outside"}


def test_one_task_looks_up_many_files_of_a_micro_batch(spark, tmp_path):
    src, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    make(src, {f"f{i:03d}.txt": b"x" for i in range(60)})
    query = watch_directory(spark, src, ckpt, lambda batch, batch_id: batch.collect(), max_files=60)
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = [tracker.getJobInfo(job) for job in tracker.getJobIdsForGroup(str(query.runId))]
    tasks = [tracker.getStageInfo(stage).numTasks for job in jobs for stage in job.stageIds]
    assert tasks and max(tasks) < 60


def test_a_small_micro_batch_is_saved_by_one_task(spark, tmp_path):
    src, dst, state, ckpt = (str(tmp_path / n) for n in ("in", "out", "state", "ckpt"))
    files = {f"f{i:03d}[{i}].txt": b"x" for i in range(120)}
    make(src, files)
    watch_and_ingest(spark, src, dst, state, ckpt, max_files=10).awaitTermination()
    parts = [len([f for f in names if f.startswith("part-")]) for _, _, names in os.walk(f"{state}/moves")]
    assert max(parts) == 1 and sum(parts) == 12
    assert not [f for f in os.listdir(f"{ckpt}/sources/0") if f.endswith(".compact")]
    assert tree(dst) == files and tree(src) == {}


def test_a_small_micro_batch_moves_in_a_single_job(spark, tmp_path):
    src, dst, state, ckpt = (str(tmp_path / n) for n in ("in", "out", "state", "ckpt"))
    files = {f"f{i:02d}": b"%d" % i for i in range(80)}
    make(src, files)
    query = watch_and_ingest(spark, src, dst, state, ckpt, max_files=40)
    query.awaitTermination()
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))) == 2  # one per micro-batch
    assert tree(dst) == files

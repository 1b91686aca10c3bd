"""Intake on small trees built by each test: listing rules, moves, receipts,
gates and reruns, checked on the file system as well as in the rows."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from dropzone import schemas
from dropzone.operators.move import MoveError, move_files, save_moves
from dropzone.plans.ingest import ingest, plan_moves, run_moves
from dropzone.sources.content import read_content
from dropzone.sources.listing import scan_files


def make(root, files):
    for rel, data in files.items():
        p = os.path.join(root, rel)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "wb") as fh:
            fh.write(data)


def tree(root):
    out = {}
    for folder, _dirs, names in os.walk(root):
        for n in names:
            p = os.path.join(folder, n)
            if not os.path.islink(p):
                with open(p, "rb") as fh:
                    out[os.path.relpath(p, root)] = fh.read()
    return out


@pytest.fixture
def dirs(tmp_path):
    src, dst, state = tmp_path / "in", tmp_path / "out", tmp_path / "state"
    src.mkdir()
    return str(src), str(dst), str(state)


def test_one_file_is_moved_with_its_bytes(spark, dirs):
    src, dst, state = dirs
    make(src, {"a.txt": b"hello\n"})
    rows = ingest(spark, src, dst, state, "r1").collect()
    assert [(r.rel_path, r.status, bytes(r.content)) for r in rows] == [("a.txt", "moved", b"hello\n")]
    assert tree(src) == {} and tree(dst) == {"a.txt": b"hello\n"}


def test_limit_one_takes_files_in_byte_order(spark, dirs):
    src, dst, state = dirs
    make(src, {"c": b"3", "a": b"1", "b": b"2", "B": b"0"})
    taken = []
    for i in range(5):
        r = run_moves(spark, src, dst, state, f"run{i}", limit=1)
        if r is None:
            break
        taken += [x.rel_path for x in r.collect()]
    assert taken == ["B", "a", "b", "c"]


def test_empty_input_writes_nothing(spark, dirs):
    src, dst, state = dirs
    os.makedirs(os.path.join(src, "empty", "folders"))
    out = ingest(spark, src, dst, state, "r1")
    assert out.count() == 0 and "content" in out.columns
    assert not os.path.exists(state) and not os.path.exists(dst)


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_files(spark, str(tmp_path / "nope"))
    with pytest.raises(FileNotFoundError):
        ingest(spark, str(tmp_path / "nope"), str(tmp_path / "o"), str(tmp_path / "s"), "r")


SKIPPED = {"empty.txt": b"", ".hid": b"h", "_und": b"u", "_d/z.txt": b"z", "x._COPYING_": b"c", "d/.h/y": b"y", "_m=1": b"m"}


def test_default_listing_skips_what_spark_skips_and_all_files_takes_it(spark, dirs):
    src, dst, state = dirs
    make(src, {**SKIPPED, "ok.txt": b"ok"})
    assert {r.rel_path for r in scan_files(spark, src).collect()} == {"ok.txt"}
    assert {r.rel_path for r in scan_files(spark, src, all_files=True).collect()} == set(SKIPPED) | {"ok.txt"}
    ingest(spark, src, dst, state, "default").count()
    assert tree(src) == SKIPPED
    ingest(spark, src, dst, state, "sweep", all_files=True).count()
    assert tree(src) == {} and tree(dst) == {**SKIPPED, "ok.txt": b"ok"}


def test_symlinks_are_listed_by_default_but_refused_by_the_mover(spark, dirs, tmp_path):
    src, dst, state = dirs
    outside = tmp_path / "outside"
    # A made-up file outside the tree, standing for data a link must not expose.
    make(str(outside), {"secret.txt": b"s"})
    make(src, {"real.txt": b"r"})
    os.symlink(outside / "secret.txt", os.path.join(src, "link.txt"))
    os.symlink(outside, os.path.join(src, "linkdir"))
    listed = {r.rel_path for r in scan_files(spark, src).collect()}
    assert listed == {"real.txt", "link.txt", "linkdir/secret.txt"}
    assert {r.rel_path for r in scan_files(spark, src, all_files=True).collect()} == {"real.txt"}
    receipts = {r.rel_path: r for r in run_moves(spark, src, dst, state, "r1", on_error="record").collect()}
    assert receipts["real.txt"].status == "moved"
    for rel in ("link.txt", "linkdir/secret.txt"):
        assert receipts[rel].status == "failed" and "symbolic link" in receipts[rel].error
    assert tree(str(outside)) == {"secret.txt": b"s"}
    assert os.path.islink(os.path.join(src, "link.txt"))


def test_nested_twins_keep_their_relative_paths(spark, dirs):
    src, dst, state = dirs
    make(src, {"a.txt": b"top", "sub/a.txt": b"nested"})
    ingest(spark, src, dst, state, "r1").count()
    assert tree(dst) == {"a.txt": b"top", "sub/a.txt": b"nested"}


def test_source_bytes_overwrite_an_existing_target(spark, dirs):
    src, dst, state = dirs
    make(src, {"a.txt": b"new"})
    make(dst, {"a.txt": b"old and longer", "keep.txt": b"k"})
    rows = ingest(spark, src, dst, state, "r1").collect()
    assert rows[0].replaced is True and bytes(rows[0].content) == b"new"
    assert tree(dst) == {"a.txt": b"new", "keep.txt": b"k"}


AWKWARD = {"s p+%.txt": b"1", "é.txt": b"2", "é.txt": b"3", "g[1].txt": b"4", "a:b.txt": b"5", "a;b.txt": b"6", "t ": b"7"}


def test_awkward_names_are_data(spark, dirs):
    src, dst, state = dirs
    make(src, AWKWARD)
    rows = ingest(spark, src, dst, state, "r1").collect()
    assert {r.rel_path: bytes(r.content) for r in rows} == AWKWARD
    assert tree(dst) == AWKWARD


def test_vanished_file_gives_failed_receipt_and_raises(spark, dirs):
    src, dst, state = dirs
    make(src, {"a": b"1", "b": b"2"})
    save_moves(plan_moves(spark, src, dst), state, "r1")
    os.remove(os.path.join(src, "b"))
    with pytest.raises(MoveError):
        run_moves(spark, src, dst, state, "r1")
    make(src, {"c": b"3"})
    save_moves(plan_moves(spark, src, dst), state, "r2")
    os.remove(os.path.join(src, "c"))
    got = {r.rel_path: (r.status, r.error is None) for r in run_moves(spark, src, dst, state, "r2", on_error="record").collect()}
    assert got == {"c": ("failed", False)}


def test_interrupted_run_repeated_gives_one_receipt_per_file(spark, dirs):
    src, dst, state = dirs
    files = {f"f{i}": bytes([i]) * (i + 1) for i in range(6)}
    make(src, files)
    saved = save_moves(plan_moves(spark, src, dst), state, "r1")
    assert saved.count() == 6
    for rel in ("f0", "f3"):
        os.makedirs(dst, exist_ok=True)
        os.replace(os.path.join(src, rel), os.path.join(dst, rel))
    rows = ingest(spark, src, dst, state, "r1").collect()
    assert sorted((r.rel_path, r.status) for r in rows) == [
        ("f0", "already_moved"), ("f1", "moved"), ("f2", "moved"), ("f3", "already_moved"), ("f4", "moved"), ("f5", "moved")
    ]
    assert tree(dst) == files and tree(src) == {}
    again = ingest(spark, src, dst, state, "r1").collect()
    assert sorted(r.status for r in again) == ["already_moved"] * 6


def test_target_or_state_inside_source_is_rejected(spark, dirs):
    src, dst, state = dirs
    make(src, {"a": b"1"})
    with pytest.raises(ValueError):
        ingest(spark, src, os.path.join(src, "out"), state, "r1")
    with pytest.raises(ValueError):
        ingest(spark, src, dst, os.path.join(src, "state"), "r1")
    assert tree(src) == {"a": b"1"}


CONTENT_CASES = [
    (b"", []),
    (b"\n", [""]),
    (b"a", ["a"]),
    (b"a\n", ["a"]),
    (b"a\n\n", ["a", ""]),
    (b"a\r\nb\rc\n\nd", ["a\r", "b\rc", "", "d"]),
    (b"a\xffb", ["a�b"]),
    (b"\xef\xbb\xbfhi\n", ["﻿hi"]),
]


def test_content_is_byte_exact_and_lines_split_on_lf_only(spark, tmp_path):
    import gzip

    from dropzone.plans.inventory import lines_of

    root = str(tmp_path / "c")
    files = {f"case{i}.bin": data for i, (data, _) in enumerate(CONTENT_CASES)}
    files["zipped.gz"] = gzip.compress(b"line1\nline2\n")
    make(root, files)
    got = {r.rel_path: bytes(r.content) for r in read_content(spark, root, all_files=True).collect()}
    assert got == files
    lines = read_content(spark, root, all_files=True)
    by_file = {}
    for r in lines_of(lines).orderBy("rel_path", "line_no").collect():
        by_file.setdefault(r.rel_path, []).append(r.line)
    for i, (_, expected) in enumerate(CONTENT_CASES):
        assert by_file.get(f"case{i}.bin", []) == expected


def test_listing_keeps_microsecond_modification_times(spark, tmp_path):
    root = str(tmp_path / "t")
    make(root, {"a": b"1"})
    ns = 1_764_000_000_123_456_000
    os.utime(os.path.join(root, "a"), ns=(ns, ns))
    r = scan_files(spark, root).collect()[0]
    import calendar

    assert calendar.timegm(r.modified_at.utctimetuple()) * 1_000_000 + r.modified_at.microsecond == ns // 1000


def test_wide_and_deep_tree_is_listed_over_several_levels(spark, tmp_path, monkeypatch):
    from dropzone.sources import listing

    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 5)
    root = str(tmp_path / "w")
    files = {f"d{i}/e{j}/f{k}.txt": b"x" for i in range(4) for j in range(3) for k in range(3)}
    make(root, files)
    assert {r.rel_path for r in scan_files(spark, root).collect()} == set(files)


@pytest.mark.parametrize("all_files", [False, True])
def test_one_huge_folder_is_looked_up_by_many_tasks(spark, tmp_path, monkeypatch, all_files):
    from dropzone.sources import listing

    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 10)
    root = str(tmp_path / "flat")
    files = {f"f{i}.txt": b"x" for i in range(100)} | {f"d{i}/inner.txt": b"y" for i in range(15)}
    make(root, {**files, ".hidden": b"h"})
    found, n, tables = listing.list_tree_in(spark, root, all_files)
    want = set(files) | ({".hidden"} if all_files else set())
    assert sorted(r.rel_path for r in found.collect()) == sorted(want) and n == len(want)
    level = os.path.join(tables.replace("file:", ""), "level=1")
    assert sum(name.endswith(".parquet") for name in os.listdir(level)) > 5


def test_conservation_and_repeated_single_runs_equal_one_full_run(spark, tmp_path):
    files = {"a": b"1", "b/c": b"22", "b/d/e": b"333", "z z": b"4444"}
    a, b = tmp_path / "A", tmp_path / "B"
    for base in (a, b):
        make(str(base / "in"), files)
    full = {r.rel_path for r in ingest(spark, str(a / "in"), str(a / "out"), str(a / "s"), "full").collect()}
    single, i = set(), 0
    while (r := run_moves(spark, str(b / "in"), str(b / "out"), str(b / "s"), f"one{i}", limit=1)) is not None:
        single |= {x.rel_path for x in r.collect()}
        i += 1
    assert full == single == set(files)
    for base in (a, b):
        both = {**tree(str(base / "in")), **tree(str(base / "out"))}
        assert both == files


def test_order_by_modification_time_before_limit(spark, dirs):
    src, dst, state = dirs
    make(src, {"new": b"1", "old": b"2", "mid": b"3", "tie_b": b"4", "tie_a": b"5"})
    for name, t in (("new", 300), ("old", 100), ("mid", 200), ("tie_b", 150), ("tie_a", 150)):
        os.utime(os.path.join(src, name), ns=(t * 10**9, t * 10**9))
    rows = ingest(spark, src, dst, state, "r", limit=3, order_by=("modified_at", "rel_path")).collect()
    assert sorted(r.rel_path for r in rows) == ["old", "tie_a", "tie_b"]
    assert set(tree(src)) == {"new", "mid"}


def test_process_hook_runs_on_moved_files_only(spark, dirs):
    from dropzone.operators.process import LINE_FEED_COUNTS, count_line_feeds

    src, dst, state = dirs
    make(src, {"a": b"x\ny\n", "b": b"\r\n\xff\n\n", ".h": b"\n"})
    rows = ingest(spark, src, dst, state, "r", process=(count_line_feeds, LINE_FEED_COUNTS)).collect()
    assert {r.rel_path: r.n_newlines for r in rows} == {"a": 2, "b": 3}


def test_receipts_are_read_back_once_per_file(spark, dirs):
    src, dst, state = dirs
    make(src, {f"x{i}": hashlib.md5(bytes([i])).digest() for i in range(20)})
    moved = move_files(plan_moves(spark, src, dst), state, "run:1 100%")
    assert moved.count() == 20 and moved.select("rel_path").distinct().count() == 20
    assert {r.run_id for r in moved.collect()} == {"run:1 100%"}


def test_intake_of_a_tree_that_needs_several_listing_passes(spark, dirs, monkeypatch):
    from dropzone.sources import listing
    from dropzone.session import checkpoint_root

    monkeypatch.setattr(listing, "ENTRIES_PER_TASK", 4)
    src, dst, state = dirs
    files = {f"a{i}/b{j}/c{k}.txt": f"{i}{j}{k}".encode() for i in range(3) for j in range(3) for k in range(4)}
    make(src, {**files, "a0/.skip": b"h"})
    root = checkpoint_root(spark).replace("file:", "")
    before = {n for n in os.listdir(root) if n.startswith("listing-")}
    rows = ingest(spark, src, dst, state, "deep").collect()
    assert sorted(r.rel_path for r in rows) == sorted(files) and {r.status for r in rows} == {"moved"}
    assert tree(dst) == files and tree(src) == {"a0/.skip": b"h"}
    assert {n for n in os.listdir(root) if n.startswith("listing-")} == before


def test_overlapped_file_calls_keep_rows_and_order(tmp_path, monkeypatch):
    """The mover and reader task functions, run here with the threaded path
    forced on, keep every row and its order."""
    import pyarrow as pa

    from dropzone import fsutil
    from dropzone.operators.move import _mover
    from dropzone.sources.content import _reader

    monkeypatch.setattr(fsutil, "is_remote", lambda uri: True)
    src, dst = tmp_path / "in", tmp_path / "out"
    files = {f"t/{i:03d}.bin": bytes([i % 251]) * (i + 1) for i in range(60)}
    make(str(src), files)
    rels = sorted(files)
    batch = pa.RecordBatch.from_pydict(
        {
            "path": [f"file:{src}/{r}" for r in rels],
            "rel_path": rels,
            "size_bytes": [len(files[r]) for r in rels],
            "modified_at": pa.array([0] * len(rels), pa.timestamp("us", tz="UTC")),
            "target_path": [f"file:{dst}/{r}" for r in rels],
            "run_id": ["threads"] * len(rels),
            "replaces": [False] * len(rels),
            "waiting": [True] * len(rels),
        }
    )
    out = pa.Table.from_batches(list(_mover()(iter([batch]))))
    assert out.column("rel_path").to_pylist() == rels
    assert set(out.column("status").to_pylist()) == {"moved"} and tree(str(dst)) == files
    back = pa.RecordBatch.from_pydict({"path": [f"file:{dst}/{r}" for r in rels], "rel_path": rels})
    read = pa.Table.from_batches(list(_reader(0)(iter([back]))))
    assert read.column("rel_path").to_pylist() == rels
    assert [bytes(b) for b in read.column("content").to_pylist()] == [files[r] for r in rels]


def test_process_hook_accepts_a_pandas_function(spark, dirs):
    src, dst, state = dirs
    make(src, {"a": b"x\ny\n", "b/c": b"\xff\xfe"})

    def sizes_and_heads(frames):
        for pdf in frames:
            yield pdf.assign(head=pdf["content"].map(lambda b: bytes(b[:1]).hex()))[["rel_path", "size_bytes", "head"]]

    rows = ingest(spark, src, dst, state, "pd", process=(sizes_and_heads, "rel_path string, size_bytes long, head string", "pandas")).collect()
    assert sorted(tuple(r) for r in rows) == [("a", 4, "78"), ("b/c", 2, "ff")]


def test_retried_task_gives_the_same_receipts(spark, dirs):
    from dropzone.operators.move import _mover

    src, dst, state = dirs
    make(src, {"new": b"1", "old": b"22"})
    make(dst, {"old": b"xx"})
    saved = save_moves(plan_moves(spark, src, dst), state, "r1").withColumn("waiting", F.lit(True))
    batches = saved.toArrow().to_batches()
    seen = [[(r["rel_path"], r["status"], r["replaced"]) for b in _mover()(batches) for r in b.to_pylist()] for _ in range(2)]
    assert seen[0] == seen[1] and sorted(seen[0]) == [("new", "moved", False), ("old", "moved", True)]


def test_repeated_task_of_a_small_run_keeps_the_list_it_saved(spark, dirs):
    from dropzone.operators.move import _mover, _saved_first, saved_moves, saved_moves_folder

    src, dst, state = dirs
    make(src, {"a": b"1", "b": b"22", "c": b"3"})
    make(dst, {"b": b"xx"})
    run_id = F.lit("r1").alias("run_id")
    batches = plan_moves(spark, src, dst).select(*schemas.MOVES.names, run_id).toArrow().to_batches()

    def dies_half_way(rows):
        for batch in rows:
            list(_mover()([batch.slice(0, 2)]))
            raise RuntimeError("stopped by the test")

    folder = saved_moves_folder(state, "r1")
    with pytest.raises(RuntimeError, match="stopped by the test"):
        list(_saved_first(folder, dies_half_way)(batches))
    # By now a listing finds only what is left.
    left = plan_moves(spark, src, dst).select(*schemas.MOVES.names, run_id).toArrow().to_batches()
    got = [(r["rel_path"], r["status"], r["replaced"]) for b in _saved_first(folder, _mover())(left) for r in b.to_pylist()]
    assert sorted(got) == [("a", "moved", False), ("b", "moved", True), ("c", "moved", False)]
    assert sorted(r.rel_path for r in saved_moves(spark, state, "r1").collect()) == ["a", "b", "c"]


def test_folder_that_became_a_file_gives_failed_receipts(spark, dirs):
    src, dst, state = dirs
    make(src, {"d/a": b"1", "b": b"2"})
    save_moves(plan_moves(spark, src, dst), state, "r1")
    os.remove(os.path.join(src, "d/a"))
    os.rmdir(os.path.join(src, "d"))
    make(src, {"d": b"now a file"})
    got = {r.rel_path: r.status for r in run_moves(spark, src, dst, state, "r1", on_error="record").collect()}
    assert got == {"d/a": "failed", "b": "moved"}


def test_looping_links_do_not_stop_the_listing(spark, dirs):
    src, _, _ = dirs
    make(src, {"a/x": b"1", "b/y": b"2"})
    os.symlink("self", os.path.join(src, "self"))
    os.symlink(os.path.join(src, "b"), os.path.join(src, "a/to_b"))
    os.symlink(os.path.join(src, "a"), os.path.join(src, "b/to_a"))
    assert {r.rel_path for r in scan_files(spark, src).collect()} == {"a/x", "b/y", "a/to_b/y", "b/to_a/x"}


def test_condition_takes_some_files_and_leaves_the_rest(spark, dirs):
    src, dst, state = dirs
    make(src, {"a.csv": b"1", "b.txt": b"2", "c.csv": b"3"})
    taken = ingest(spark, src, dst, state, "r1", limit=1, condition=F.col("rel_path").endswith(".csv")).collect()
    assert [r.rel_path for r in taken] == ["a.csv"] and set(tree(src)) == {"b.txt", "c.csv"}
    assert run_moves(spark, src, dst, state, "r2", condition=F.col("rel_path") == "none") is None
    assert set(tree(src)) == {"b.txt", "c.csv"}


def test_move_between_two_stores_copies_then_deletes(tmp_path, monkeypatch):
    from pyarrow import fs as pafs

    from dropzone import fsutil

    # Two local folders stand in for two object stores.
    stores = {n: pafs.SubTreeFileSystem(str(tmp_path / n), pafs.LocalFileSystem()) for n in ("one", "two")}
    make(str(tmp_path / "one"), {"in/a b%20c#.txt": b"hello"})
    (tmp_path / "two").mkdir()
    monkeypatch.setattr(fsutil, "arrow_fs", lambda uri: (stores[uri.split("/")[2]], uri.split("/", 3)[3]))
    move = lambda: fsutil.Mover("s3://one/in").move("s3://one/in/a b%20c#.txt", "s3://two/out/a b%20c#.txt", 5)
    assert move() == ("moved", None, False)
    assert tree(str(tmp_path / "two")) == {"out/a b%20c#.txt": b"hello"} and tree(str(tmp_path / "one")) == {}
    assert move() == ("already_moved", None, None)


def test_large_files_are_read_one_at_a_time(tmp_path, monkeypatch):
    import pyarrow as pa

    from dropzone.sources import content

    monkeypatch.setattr(content, "BATCH_BYTES", 3000)
    make(str(tmp_path), {f"f{i}": b"x" * 1000 for i in range(10)})
    opened = []
    monkeypatch.setattr(content.fsutil, "read_bytes", lambda p: opened.append(p) or open(p, "rb").read())
    batches = content._reader(0)(iter([pa.record_batch({"path": [str(tmp_path / f"f{i}") for i in range(10)]})]))
    assert next(batches).num_rows == 3 and len(opened) == 3


def test_many_small_folders_share_listing_tasks():
    from dropzone.sources.listing import _tasks_for

    assert [_tasks_for(n, 0) for n in (1, 80, 4000, 51200)] == [1, 10, 64, 100]
    assert _tasks_for(0, 50000) == 3


def test_read_files_are_handed_on_a_few_megabytes_at_a_time(tmp_path):
    import pyarrow as pa

    from dropzone.sources import content

    paths = [str(tmp_path / f"{i}.bin") for i in range(3)]
    for path in paths:
        with open(path, "wb") as fh:
            fh.write(bytes(5 << 20))
    batches = list(content._reader(0)([pa.RecordBatch.from_pydict({"path": [f"file:{p}" for p in paths]})]))
    assert [b.num_rows for b in batches] == [1, 1, 1]

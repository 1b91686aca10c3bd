"""Moves between separate stores, and back without overwriting."""

import os

import pytest

from dropzone import fsutil
from dropzone.plans.ingest import ingest
from dropzone.plans.restore import restore_files
from tests.test_intake import make, tree


@pytest.fixture
def dirs(tmp_path):
    (tmp_path / "in").mkdir()
    return [str(tmp_path / n) for n in ("in", "out", "state")]


def test_copies_replace_partial_ones_under_names_of_any_length(spark, dirs):
    src, dst, state = dirs
    files = {"a b%20:+.txt": b"12345678", "é" * 127 + "x": b"long", "d/e": b"1", "f": b"22"}
    make(src, files)
    make(dst, {"a b%20:+.txt": b"1234", "f": b"2", "other": b"o"})
    rows = ingest(spark, src, dst, state, "r1", copies=True).collect()
    assert {r.rel_path: (r.status, r.replaced, bytes(r.content)) for r in rows} == {
        name: ("moved", name in ("a b%20:+.txt", "f"), data) for name, data in files.items()
    }
    assert tree(src) == {} and tree(dst) == {**files, "other": b"o"}


@pytest.mark.parametrize("step", ["copyfile", "replace", "unlink"])
def test_a_copy_interrupted_at_any_step_is_finished_by_the_next(tmp_path, monkeypatch, step):
    src, dst = str(tmp_path / "in"), str(tmp_path / "out")
    make(src, {"a": b"12345678"})
    make(dst, {"a": b"12"})

    class Killed(BaseException):
        pass

    def killed(*args, **kwargs):
        if step == "copyfile":
            make(os.path.dirname(args[1]), {os.path.basename(args[1]): b"123"})
        raise Killed

    with monkeypatch.context() as patch:
        patch.setattr(fsutil.shutil if step == "copyfile" else fsutil.os, step, killed)
        with pytest.raises(Killed):
            fsutil.Mover(src, copies=True).move(f"{src}/a", f"{dst}/a", 8)
    assert b"12345678" in (tree(src).get("a"), tree(dst).get("a"))  # complete in one store at least
    assert fsutil.Mover(src, copies=True).move(f"{src}/a", f"{dst}/a", 8)[0] == "moved"
    assert tree(src) == {} and tree(dst) == {"a": b"12345678"}


@pytest.mark.parametrize("copies", [False, True])
def test_a_move_that_may_not_overwrite(tmp_path, copies):
    src, dst = str(tmp_path / "in"), str(tmp_path / "out")
    make(src, {"a": b"1", "b": b"2", "c": b"3"})
    make(dst, {"a": b"newer"})
    os.link(f"{src}/c", f"{dst}/c")  # as an attempt leaves it that was killed half-way
    mover = fsutil.Mover(src, copies, overwrite=False)
    assert [mover.move(f"{src}/{n}", f"{dst}/{n}", 1)[0] for n in "abc"] == ["failed", "moved", "moved"]
    assert tree(src) == {"a": b"1"} and tree(dst) == {"a": b"newer", "b": b"2", "c": b"3"}


def test_restore_brings_back_what_it_can_and_repeats_its_outcomes(spark, dirs):
    inbox, archive, state = dirs
    files = {"a": b"1", "d/b": b"22", "gone": b"3", "grown": b"4", "taken": b"5", ".hid": b"6"}
    make(inbox, files)
    ingest(spark, inbox, archive, state, "r1", all_files=True).count()
    receipts = spark.read.parquet(f"{state}/receipts")
    os.unlink(f"{archive}/gone")
    make(archive, {"grown": b"44", "unknown": b"x"})
    make(inbox, {"taken": b"newer", "fresh": b"y"})
    expected = {"a": "restored", "d/b": "restored", ".hid": "restored", "gone": "missing", "grown": "changed", "taken": "name_taken"}
    for _ in range(2):
        found = restore_files(spark, receipts, archive, inbox, f"{state}/back", "u1")
        assert {r.rel_path: r.outcome for r in found.collect()} == expected
    assert tree(inbox) == {"a": b"1", "d/b": b"22", ".hid": b"6", "taken": b"newer", "fresh": b"y"}
    assert tree(archive) == {"grown": b"44", "taken": b"5", "unknown": b"x"}
    assert spark.read.parquet(f"{state}/back/receipts").count() == len(expected)


def test_a_reading_task_holds_few_bytes_at_a_time(tmp_path):
    import pyarrow as pa

    from dropzone.sources.content import _reader

    for i in range(6):
        (tmp_path / f"f{i}").write_bytes(bytes([i]) * (8 << 20))
    paths = pa.RecordBatch.from_pydict({"path": [f"file:{tmp_path}/f{i}" for i in range(6)]})
    sizes, firsts = [], []
    for batch in _reader(0)([paths]):
        sizes.append(batch.column("content").nbytes)
        firsts += [content.as_buffer()[0] for content in batch.column("content")]
    assert firsts == list(range(6)) and max(sizes) < 25 << 20

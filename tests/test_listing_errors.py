"""A store that fails must not look like a tree with fewer files."""

import errno
import os

import pyarrow as pa
import pytest

from dropzone.sources import listing


def walked(root):
    start = pa.RecordBatch.from_pydict({"kind": ["dir"], "rel_path": [""]})
    walk = listing._walker(str(root), all_files=False, budget=100)
    return [name for batch in walk([start]) for name in batch.column(1).to_pylist()]


@pytest.mark.parametrize("code, fails", [(errno.EIO, True), (errno.EACCES, True), (errno.ENOENT, False), (errno.ELOOP, False)])
def test_only_vanished_files_and_broken_links_are_left_out(tmp_path, monkeypatch, code, fails):
    for name in ("a", "b"):
        (tmp_path / name).write_text("x")
    stat = os.stat

    def failing(path, *args, **kwargs):
        if str(path).endswith("/b"):
            raise OSError(code, os.strerror(code), path)
        return stat(path, *args, **kwargs)

    monkeypatch.setattr(listing.os, "stat", failing)
    if fails:
        with pytest.raises(OSError):
            walked(tmp_path)
    else:
        assert walked(tmp_path) == ["a"]


def test_a_listing_sends_no_rows_from_python(spark, tmp_path, monkeypatch):
    # Such rows would start further Python workers on every executor.
    (tmp_path / "a.txt").write_text("x")
    monkeypatch.setattr(type(spark), "createDataFrame", None)
    assert [r.rel_path for r in listing.scan_files(spark, str(tmp_path)).collect()] == ["a.txt"]

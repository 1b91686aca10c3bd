"""The stream that reads saved listings, on small trees."""

import os

import pytest

from dropzone import schemas
from dropzone.operators.receipts import read_runs, receipts_folder
from dropzone.plans import log_levels
from tests.test_intake import make, tree


@pytest.fixture
def folders(tmp_path):
    (tmp_path / "in").mkdir()
    return [str(tmp_path / n) for n in ("in", "out", "state", "ckpt")]


def moved(spark, state):
    rows = read_runs(spark, receipts_folder(state), schemas.MOVER_RECEIPTS).collect()
    return sorted((r.rel_path, r.status) for r in rows)


@pytest.mark.parametrize("max_files", [1, 100])
def test_levels_are_counted_once_whatever_the_batches(spark, folders, max_files):
    src, dst, _, _ = folders
    line = b"2024-02-28T23:59:59.999Z INFO started\r"
    files = {
        "a.log": b"\xef\xbb\xbf" + line + b"2024-02-29T00:00:00.000Z WARN \xff\n 2024-02-29T00:00:00.000Z WARN no\n",
        "b/A.LOG": line * 3 + b"2023-02-29T00:00:00.000Z INFO no such day\n2024-01-01T24:00:00.000Z INFO no such hour\n2024-01-01T01:00:00.000Z info no",
        "copy.log": line * 3, "c.txt": line, "empty.log": b"",
    }
    make(src, files)
    for _ in range(2):
        counts = log_levels.stream_levels(spark, *folders, max_files)
        assert sorted((str(r.hour), r.level, r.n_entries) for r in counts.selectExpr("cast(hour as string) hour", "level", "n_entries").collect()) == [
            ("2024-02-28 23:00:00", "INFO", 7), ("2024-02-29 00:00:00", "WARN", 1)
        ]
    assert set(tree(src)) == {"c.txt", "empty.log"}

"""Reports without an SQL statement, against plain Python over the same table."""

import os
import unicodedata

import pyarrow.parquet as pq
import pytest

from dropzone.plans import jobs

PREFIX = "file:/srv/landing/inbox/"


def inbox_rows(data_dir, scale):
    t = pq.read_table(os.path.join(data_dir, scale, "inbox_files.parquet"), columns=["path", "content"]).to_pylist()
    return [(r["path"][len(PREFIX):], r["content"]) for r in t]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_emit_lines_equals_python_decoding(spark, data_dir, scale):
    want = []
    for rel, data in inbox_rows(data_dir, scale):
        text = data.decode("utf-8", "replace")
        parts = text.split("\n")
        if text == "" or text.endswith("\n"):
            parts = parts[:-1]
        want += [(rel, i + 1, line) for i, line in enumerate(parts)]
    got = [tuple(r) for r in jobs.emit_lines(spark, os.path.join(data_dir, scale)).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_awkward_names_equal_python_rules(spark, data_dir, scale):
    allowed = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._-/")
    white = {chr(c) for c in (9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)} | {
        chr(c) for c in range(0x2000, 0x200B)
    }
    want = set()
    for rel, _ in inbox_rows(data_dir, scale):
        if all(c in allowed for c in rel):
            continue
        want.add((
            rel,
            any(c in white for c in rel),
            any(ord(c) > 127 for c in rel),
            ":" in rel,
            any(ord(c) < 128 and c not in allowed and c != ":" and c not in white for c in rel),
        ))
    got = {tuple(r) for r in jobs.awkward_names(spark, os.path.join(data_dir, scale)).collect()}
    assert got == want and all(any(r[1:]) for r in got)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_case_insensitive_collisions_equal_python_folding(spark, data_dir, scale):
    rels = [rel for rel, _ in inbox_rows(data_dir, scale)]
    fold = lambda s: unicodedata.normalize("NFC", s).lower()
    sizes = {}
    for r in rels:
        sizes[fold(r)] = sizes.get(fold(r), 0) + 1
    want = {(r, sizes[fold(r)]) for r in rels if sizes[fold(r)] >= 2}
    got = {tuple(r) for r in jobs.case_insensitive_collisions(spark, os.path.join(data_dir, scale)).collect()}
    assert got == want and want

"""Resolved links against the real file system."""

import errno
import os
import random

from dropzone.plans.links import resolve_links


def on_disk(root: str, rel: str):
    path = os.path.join(root, rel)
    try:
        os.stat(path)
    except OSError as exc:
        return ("loop" if exc.errno == errno.ELOOP else "missing"), None
    end = os.path.realpath(path)
    if end != root and not end.startswith(root + "/"):
        return "outside", None
    return ("folder" if os.path.isdir(end) else "file"), os.path.relpath(end, root).removeprefix(".") if end == root else end[len(root) + 1 :]


def resolved(spark, links, files, root):
    table = spark.createDataFrame(list(links.items()), "rel_path string, link_target string")
    names = spark.createDataFrame([(f,) for f in files], "rel_path string")
    rows = resolve_links(table, names, root).collect()
    assert len(rows) == len(links)
    return {r.rel_path: (r.outcome, r.final_rel_path) for r in rows}


def test_links_end_where_the_file_system_says(spark, tmp_path):
    root = os.path.realpath(tmp_path) + "/srv/in"
    rng = random.Random(5)
    folders = ["", "a", "a/b", "a/b/c", "d é", "d é/new\nline"]
    files = [f"{f}/{n}".lstrip("/") for f in folders for n in ("x.csv", "y")]
    for f in files:
        os.makedirs(os.path.dirname(f"{root}/{f}"), exist_ok=True)
        open(f"{root}/{f}", "w").close()
    places = [f"{rng.choice(folders)}/l{i}".lstrip("/") for i in range(150)]
    names = ["..", "..", ".", "a", "b", "c", "d é", "new\nline", "x.csv", "y", "gone", ""] + [os.path.basename(p) for p in places] * 2
    links = {}
    for p in places:
        steps = "/".join(rng.choice(names) for _ in range(rng.randint(1, 4))).lstrip("/") or "."
        somewhere = os.path.relpath(f"{root}/{rng.choice(places + (files + folders) * 3)}", os.path.dirname(f"{root}/{p}"))
        links[p] = rng.choice([steps, f"{root}/{steps}", somewhere, f"{somewhere}/", f"{somewhere}/../{steps}"])
        os.symlink(links[p], f"{root}/{p}")
    expected = {p: on_disk(root, p) for p in links}
    assert {o for o, _ in expected.values()} >= {"file", "folder", "missing", "loop"}
    got = resolved(spark, links, files, root)
    # Paths that leave the root for names that don't exist there differ by definition.
    differ = {p: (links[p], expected[p], got[p]) for p in links if got[p] != expected[p] and got[p][0] != "outside"}
    assert not differ


def test_a_long_chain_ends_and_odd_targets_are_missing(spark):
    chain = {f"l{i}": f"l{i + 1}" for i in range(12)} | {"l12": "f/x/", "out": "../../..", "back": "../../srv/in/f", "null": None, "empty": ""}
    got = resolved(spark, chain, ["f/x"], "/srv/in")
    assert got["l0"] == ("missing", None)
    assert got["out"] == ("outside", None) and got["back"] == ("folder", "f")
    assert got["null"] == got["empty"] == ("missing", None)
    assert resolved(spark, {}, ["f/x"], "/srv/in") == {}

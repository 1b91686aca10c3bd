"""Files packed into containers come back byte for byte."""

import datetime as dt
import random
from collections import Counter, defaultdict

from dropzone.plans.packs import pack_files, read_index, unpack_files

SCHEMA = "rel_path string, modified_at timestamp, length long, content binary"
WHEN = dt.datetime(2026, 11, 1)


def test_every_file_comes_back_and_containers_keep_the_limit(spark, tmp_path):
    rng, limit = random.Random(3), 1000
    sizes = [0, 0, 499, 500, 501, 1000, 1001, 5000] + [rng.randint(0, 700) for _ in range(400)]
    rows = [(f"p{i % 7}/ n%2F{i}\n.é", WHEN, n, rng.randbytes(n)) for i, n in enumerate(sizes)]
    rows += rows[2:3]  # a repeated row is packed twice
    folder = f"{tmp_path}/packed"
    pack_files(spark.createDataFrame(rows, SCHEMA).repartition(5), folder, limit)
    back = unpack_files(spark, folder).collect()
    assert Counter((r.rel_path, r.length, bytes(r.content)) for r in back) == Counter((r[0], r[2], r[3]) for r in rows)
    held = defaultdict(list)
    for r in back:
        held[r.container].append(r.length)
    assert all(sum(x) <= limit or len(x) == 1 for x in held.values())
    assert len(held) <= 1 + sum(r[2] for r in rows) / (limit / 4)
    assert Counter((r.rel_path, r.container) for r in read_index(spark, folder).collect()) == Counter((r.rel_path, r.container) for r in back)

    names = spark.createDataFrame([(rows[5][0],), ("absent",)], "rel_path string")
    assert [(r.rel_path, bytes(r.content)) for r in unpack_files(spark, folder, names).collect()] == [(rows[5][0], rows[5][3])]


def test_an_empty_tree_gives_no_containers(spark, tmp_path):
    pack_files(spark.createDataFrame([], SCHEMA), f"{tmp_path}/packed")
    assert unpack_files(spark, f"{tmp_path}/packed").count() == 0

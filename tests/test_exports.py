"""Loading CSV exports: typed records, and quarantined lines with their places."""

import gzip
from datetime import date
from decimal import Decimal

from dropzone.plans.exports import load_exports
from tests.test_intake import dirs, make, tree

HEADER = b"record_id,code,amount,booked_on,memo\n"


def test_records_and_quarantined_lines(spark, dirs):
    src, dst, state = dirs
    # Made up for the test: broken lines of every kind.
    files = {
        "a/one.csv": b"\xef\xbb\xbf" + HEADER + b'1,"x,-1.50,2024-02-29, memo \r\n\r\n2,,0.00,2024-01-01,\r3,c,1.00,2023-02-29,m\n4,c,1.0,2024-01-01,m',
        "two.CSV.GZ": gzip.compress(b"5,c,9999999999999999.99,0001-01-01,\xc3\xa9\n") + gzip.compress(b"6,c,1.00,2024-1-1,m\n"),
        "cut.csv.gz": gzip.compress(HEADER * 50)[:-9],
        "bytes.csv": b"7,\xff,1.00,2024-01-01,m\n8,\x00,1.00,2024-01-01,m\n9,a,b,1.00,2024-01-01,m\n1234567890123456789,c,1.00,2024-01-01,m\n",
        "other.txt": b"1,a,1.00,2024-01-01,m\n",
        "empty.csv": b"",
    }
    make(src, files)
    for _ in range(2):  # a repeated run gives the same tables
        records, quarantined = load_exports(spark, src, dst, state, "r1")
        assert sorted(map(tuple, records.collect())) == [
            ("a/one.csv", 2, 1, '"x', Decimal("-1.50"), date(2024, 2, 29), " memo "),
            ("a/one.csv", 4, 2, "", Decimal("0.00"), date(2024, 1, 1), ""),
            ("two.CSV.GZ", 1, 5, "c", Decimal("9999999999999999.99"), date(1, 1, 1), "é"),
        ]
        found = {(r.rel_path, r.line_no): r.problem for r in quarantined.collect()}
        assert found.pop(("cut.csv.gz", None)).startswith("broken gzip")
        assert found == {
            ("a/one.csv", 5): "booked_on", ("a/one.csv", 6): "amount", ("two.CSV.GZ", 2): "booked_on",
            ("bytes.csv", 1): "invalid UTF-8", ("bytes.csv", 2): "NUL byte", ("bytes.csv", 3): "not five fields", ("bytes.csv", 4): "record_id",
        }
    assert set(tree(src)) == {"other.txt", "empty.csv"} and set(tree(dst)) == set(files) - {"other.txt", "empty.csv"}


def test_nothing_is_written_without_exports(spark, dirs):
    src, dst, state = dirs
    make(src, {"a.txt": b"x"})
    records, quarantined = load_exports(spark, src, dst, state, "r1")
    assert records.count() == quarantined.count() == 0
    assert tree(dst) == {} and tree(state) == {}

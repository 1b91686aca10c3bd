"""Every table job against an independent SQL statement of its result."""

import os

import pytest

from dropzone.plans import jobs
from tests.compare import norm, oracle_rows, rows_of, same_multiset, sql_text

EXACT = [
    "with_file_name", "with_target_path", "pick_files", "has_data", "process_files", "files_by_extension",
    "backlog_by_folder", "oldest_waiting_files", "largest_files", "skipped_by_default_scan", "basename_collisions",
    "content_digests", "duplicate_content_groups", "archive_overwrites", "encoding_report", "dedupe_poll_log",
    "file_presence", "ready_files", "growing_files", "backlog_per_poll", "stuck_files", "reused_paths",
    "symlink_entries", "tree_vs_last_poll", "latest_status_per_file", "failed_moves_by_error", "run_summary",
    "daily_throughput", "receipt_reconciliation", "unreceipted_archive_files", "run_gate_outcomes",
    "legacy_run_audit", "repeatedly_picked_files", "run_config_check", "write_receipts", "merge_receipt_history",
    "receipt_gaps", "intake_wait_times", "trace_deliveries",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_job_matches_sql(spark, data_dir, scale, name):
    tables = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, tables)
    cols, expected = oracle_rows(tables, sql_text(name))
    assert df.columns == cols
    ok, extra, missing = same_multiset(rows_of(df), [tuple(norm(v) for v in r) for r in expected])
    assert ok, f"unexpected {extra} missing {missing}"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_paths_within_tolerance(spark, data_dir, scale):
    tables = os.path.join(data_dir, scale)
    got = {r.day: (r.n_rows, r.approx_paths) for r in jobs.approx_distinct_paths_per_day(spark, tables).collect()}
    _, rows = oracle_rows(tables, sql_text("approx_distinct_paths_per_day"))
    assert set(got) == {r[0] for r in rows}
    for day, n_rows, exact in rows:
        assert got[day][0] == n_rows
        assert abs(got[day][1] - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_size_percentiles_within_rank_tolerance(spark, data_dir, scale):
    import math

    import duckdb

    tables = os.path.join(data_dir, scale)
    got = {r.folder: r for r in jobs.approx_size_percentiles(spark, tables).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"""SELECT CASE WHEN strpos(substr(path, 25), '/') > 0 THEN split_part(substr(path, 25), '/', 1) ELSE '' END,
                   list(length ORDER BY length) FROM read_parquet('{tables}/inbox_files.parquet') GROUP BY 1"""
    ).fetchall()
    assert set(got) == {r[0] for r in rows}
    for folder, lengths in rows:
        n = len(lengths)
        assert got[folder].n_files == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[folder][col]
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(lengths) if v == value]
            assert ranks, (folder, col, value)
            assert min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9, (folder, col)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_emit_lines_on_valid_text(spark, data_dir, scale):
    """For files that are valid UTF-8 the lines equal a plain LF split."""
    tables = os.path.join(data_dir, scale)
    cols, expected = oracle_rows(tables, sql_text("emit_lines"))
    valid = {r[0] for r in oracle_rows(tables, "SELECT substr(path, 25) FROM inbox_files WHERE try(decode(content)) IS NOT NULL")[1]}
    df = jobs.emit_lines(spark, tables)
    got = [r for r in rows_of(df) if r[0][1] in valid]
    ok, extra, missing = same_multiset(got, [tuple(norm(v) for v in r) for r in expected])
    assert ok, f"unexpected {extra} missing {missing}"

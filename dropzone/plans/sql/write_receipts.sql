SELECT run_id, rel_path, path, size_bytes, modified_at, target_path, status, error, recorded_at FROM move_receipts

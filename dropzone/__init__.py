"""File intake on Spark: list a landing tree, gate, move with receipts, read back.

The main entry points, importable from the package root:

* sources: :func:`scan_files`, :func:`read_content`
* operators: :func:`with_file_name`, :func:`with_target_path`, :func:`has_data`,
  :func:`pick_files`, :func:`move_files`, :func:`write_receipts`,
  :func:`emit_lines`, :func:`process_files`
* the intake job: :func:`ingest`
* streaming: :func:`watch_directory`, :func:`watch_and_ingest`
"""
from dropzone.operators.lines import emit_lines
from dropzone.operators.move import MoveError, move_files
from dropzone.operators.naming import with_file_name, with_target_path
from dropzone.operators.pick import pick_files
from dropzone.operators.process import process_files
from dropzone.operators.receipts import write_receipts
from dropzone.plans.ingest import ingest
from dropzone.sources.content import read_content
from dropzone.sources.listing import scan_files
from dropzone.streaming.watch import watch_and_ingest, watch_directory

__all__ = [
    "MoveError",
    "emit_lines",
    "ingest",
    "move_files",
    "pick_files",
    "process_files",
    "read_content",
    "scan_files",
    "watch_and_ingest",
    "watch_directory",
    "with_file_name",
    "with_target_path",
    "write_receipts",
]

"""Column expressions over paths.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.  Paths are compared and cut byte for byte: nothing is
unescaped, case-folded or normalised.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dropzone.fsutil import locate

COPYING_SUFFIX = "._COPYING_"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rel_path_below(path, root: str) -> Column:
    """The part of ``path`` below folder ``root``; null when it is not below it."""
    prefix = locate(root).uri.rstrip("/") + "/"
    p = _col(path)
    return F.when(
        p.startswith(prefix), p.substr(F.lit(len(prefix) + 1), F.length(p))
    )


def strip_prefix(path, prefix: str) -> Column:
    """``path`` without a literal leading ``prefix`` (null when it lacks it)."""
    p = _col(path)
    return F.when(p.startswith(prefix), p.substr(F.lit(len(prefix) + 1), F.length(p)))


def file_name(path="path") -> Column:
    """The text after the last ``/``."""
    return F.substring_index(_col(path), "/", -1)


def folder(rel_path="rel_path") -> Column:
    """The first segment of a relative path, or '' for a file at the root."""
    r = _col(rel_path)
    return F.when(F.instr(r, "/") > 0, F.substring_index(r, "/", 1)).otherwise(F.lit(""))


def extension(name) -> Column:
    """Lower-cased text after the last '.', or '' if no '.' follows the first character."""
    n = _col(name)
    tail = n.substr(F.lit(2), F.length(n))
    return F.when(F.instr(tail, ".") > 0, F.lower(F.substring_index(n, ".", -1))).otherwise(F.lit(""))


def has_hidden_segment(rel_path="rel_path") -> Column:
    return _col(rel_path).rlike(r"(^|/)\.")


def has_underscore_segment(rel_path="rel_path") -> Column:
    return _col(rel_path).rlike(r"(^|/)_")


def is_partial_copy(rel_path="rel_path") -> Column:
    return _col(rel_path).endswith(COPYING_SUFFIX)


def is_visible(rel_path="rel_path", size="size_bytes") -> Column:
    """The default listing rule: non-empty, no segment starting with '.' or '_',
    and not a partial copy."""
    return (
        (_col(size) > 0)
        & ~has_hidden_segment(rel_path)
        & ~has_underscore_segment(rel_path)
        & ~is_partial_copy(rel_path)
    )


def skip_reason(rel_path="rel_path", size="size_bytes") -> Column:
    """Why the default listing skips a file: the first of hidden, underscore,
    copying and empty that applies; null for a visible file."""
    return (
        F.when(has_hidden_segment(rel_path), F.lit("hidden"))
        .when(has_underscore_segment(rel_path), F.lit("underscore"))
        .when(is_partial_copy(rel_path), F.lit("copying"))
        .when(_col(size) == 0, F.lit("empty"))
    )


def target_path(target: str, rel_path="rel_path") -> Column:
    """``target`` + '/' + rel_path, byte for byte; never null for a non-null rel_path.

    ``concat`` is used rather than ``concat_ws`` or ``format_string``: those turn
    a null name into the bare folder or into a file called ``null``.
    """
    base = target.rstrip("/") if target not in ("", "/") else target
    sep = "" if base.endswith("/") else "/"
    return F.concat(F.lit(base + sep), _col(rel_path))


def awkward_flags(rel_path="rel_path") -> dict[str, Column]:
    """Flags for names that need care: white space, non-ASCII, ':' and other
    ASCII characters outside letters, digits, '.', '_', '-' and '/'."""
    r = _col(rel_path)
    return {
        "has_space": r.rlike(r"\p{IsWhite_Space}"),
        "non_ascii": r.rlike(r"[^\x00-\x7F]"),
        "has_colon": r.contains(":"),
        "other_special": r.rlike(r"[\x00-\x7F&&[^A-Za-z0-9._/:\-\t\n\x0B\f\r ]]"),
    }


def is_awkward(rel_path="rel_path") -> Column:
    return _col(rel_path).rlike(r"[^A-Za-z0-9._/\-]")

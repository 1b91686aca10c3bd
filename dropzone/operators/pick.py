"""Pick the first files of a listing in a repeatable order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pick_files(files: DataFrame, n: int = 1, order_by: Sequence[str] = ("rel_path",)) -> DataFrame:
    """The first ``n`` rows by ``order_by``; ``rel_path`` always breaks ties.

    Strings order by their UTF-8 bytes.  Spark plans the sort and limit as a
    single top-k, so only ``n`` rows per partition reach the final task.
    """
    keys = list(order_by) + ([] if "rel_path" in order_by else ["rel_path"])
    return files.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def rank_rows(top: DataFrame, order_cols, rank_col: str = "rank") -> DataFrame:
    """Number an already limited result 1..n in the given order.

    Only for results cut to a few rows by a limit: the unpartitioned window
    runs in a single task.
    """
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))

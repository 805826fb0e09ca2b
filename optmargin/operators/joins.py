"""Join helpers for lookup-sized tables.

Only joins between the deal table and a lookup (instruments, valuations,
market data) carry a broadcast hint, and only when the lookup's size is
proven by a cheap upper bound: the instrument table of a day can never have
more rows than that day's series file has lines, which is a pushed-down
count on the raw table and never runs the lookup's own plan. Beyond the
bound the join is left to the planner (sort-merge, or an adaptive
broadcast when runtime statistics allow). Joins among lookups themselves are
left to Spark's size estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if(df: DataFrame, small: bool) -> DataFrame:
    """Hint a broadcast of ``df`` when its size has been proven small."""
    return F.broadcast(df) if small else df


def within_bound(row_bound: int, max_rows: int) -> bool:
    return 0 <= row_bound <= max_rows

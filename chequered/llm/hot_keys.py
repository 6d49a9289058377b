"""Joins with a table that has one row a key, when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with at least this part of all rows is hot, so there are at most as many hot keys as its inverse.
HOT_PART = 1 / 256


def join_single(rows: DataFrame, singles: DataFrame, key: str, rows_of_key: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with the one row that ``singles`` has for each key.

    rows_of_key: column of ``singles`` that counts the key's rows, dropped from
    the result; total: all of them together. Hot keys are joined where their rows
    are, by a broadcast of at most 1 / HOT_PART rows; only the others are shuffled.
    """
    hot = F.col(rows_of_key) >= F.lit(max(1.0, HOT_PART * total))
    few = F.broadcast(singles.where(hot).drop(rows_of_key))
    many = rows.join(few.select(key), key, "left_anti").join(singles.where(~hot).drop(rows_of_key), key)
    return rows.join(few, key).unionByName(many)

"""Keep one row per key.

The survivor is chosen by a column (lowest result id, latest batch date) that
is unique within a key once exact repeats are set aside, so the choice never
depends on how rows are split across tasks. It is a grouped aggregation, which
Spark combines map-side before the shuffle: exact repeats and hot keys shrink
in each task before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


def pick_one_per_key(df: DataFrame, keys: Sequence[str], by: str, highest: bool = False) -> DataFrame:
    """One row per ``keys``: the row with the lowest (or highest) ``by``.

    Rows of one key must differ in ``by`` unless they are exact repeats, which
    collapse to one row. Each column is its own ``min_by``/``max_by``
    aggregate, so a query that uses few columns reads and shuffles only those.
    """
    keys = list(keys)
    if by in keys:
        raise ValueError(f"the choosing column {by!r} cannot also be a key column")
    others = [c for c in df.columns if c not in keys and c != by]
    pick = F.max_by if highest else F.min_by
    ext = F.max if highest else F.min
    picked = df.groupBy(*keys).agg(ext(by).alias(by), *[pick(c, by).alias(c) for c in others])
    return picked.select(*df.columns)


def merge_key_figures(keys: Sequence[str], rows: str) -> list[Column]:
    """Aggregates over one row a key, with its number of ``rows``, that ``refuse_bad_keys`` judges."""
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    return [F.max(rows).alias("max_rows"), F.max(null_key.cast("int")).alias("has_null")]


def refuse_bad_keys(figures: Row, keys: Sequence[str], what: str) -> None:
    """Raise ValueError when these figures tell of a NULL in a key column or of a key on two different rows."""
    if figures["has_null"]:
        raise ValueError(f"{what} holds a NULL in merge key {list(keys)}")
    if (figures["max_rows"] or 0) > 1:
        raise ValueError(f"{what} holds two different rows for one merge key {list(keys)}")


def check_merge_keys(df: DataFrame, keys: Sequence[str], what: str = "batch") -> None:
    """Raise ValueError when a key column is NULL or a key occurs on two different rows.

    Exact repeats must be removed before the check. One aggregation job; the
    result is a single row.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    refuse_bad_keys(per_key.agg(*merge_key_figures(keys, "_n")).first(), keys, what)

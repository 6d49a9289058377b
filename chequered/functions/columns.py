"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Parsing never throws: a value that does not have the expected form becomes
NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chequered.sources.schemas import MISSING_MARKER

_INT_LITERAL = r"^[+-]?[0-9]+$"
_DECIMAL_LITERAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_CLOCK = r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Lap and session times: minutes, two-digit seconds, three-digit milliseconds.
_LAP_TIME = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"
# Seconds with three-digit milliseconds, as pit-stop durations and gaps.
_SECONDS = r"^([0-9]+)\.([0-9]{3})$"
# Elapsed race time: hours, minutes, seconds, milliseconds.
_ELAPSED = r"^([0-9]+):([0-5][0-9]):([0-5][0-9])\.([0-9]{3})$"

RACE_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def int_or_null(col: Column | str, to: str = "int") -> Column:
    """The value as an integer when the text (blanks trimmed) is an integer literal, else NULL."""
    text = F.trim(_c(col).cast("string"))
    return F.when(text.rlike(_INT_LITERAL), text.try_cast(to))


def double_or_null(col: Column | str) -> Column:
    """The value as a double when the text (blanks trimmed) is a decimal number, else NULL."""
    text = F.trim(_c(col).cast("string"))
    return F.when(text.rlike(_DECIMAL_LITERAL), text.try_cast("double"))


def missing_to_null(col: Column | str) -> Column:
    """Replace the raw feeds' missing-value marker with NULL."""
    c = _c(col)
    return F.when(c != F.lit(MISSING_MARKER), c)


def full_name(name: Column | str) -> Column:
    """Forename, one space, surname, both exactly as stored; NULL if the struct or a part is NULL."""
    n = _c(name)
    return F.concat(n.getField("forename"), F.lit(" "), n.getField("surname"))


def race_timestamp(date: Column | str, time: Column | str) -> Column:
    """Wall-clock start of a race from 'yyyy-MM-dd' and 'HH:mm:ss' text, in the session time zone.

    NULL when either part is missing, malformed or out of range.
    """
    d, t = _c(date), _c(time)
    parsed = F.try_to_timestamp(F.concat(d, F.lit(" "), t), F.lit(RACE_TIMESTAMP_FORMAT))
    return F.when(d.rlike(_DAY) & t.rlike(_CLOCK), parsed)


def race_date(ts: Column | str) -> Column:
    """Calendar date of a race start timestamp; NULL when the timestamp is NULL."""
    return F.to_date(_c(ts))


def load_time(at=None) -> Column:
    """The load's timestamp: the query start time, or a fixed instant passed by the caller."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def position_score(position: Column | str) -> Column:
    """Score of a top-ten finish on one 10-to-1 scale: a win scores 10, tenth place 1."""
    return F.lit(11) - _c(position)


def lap_time_ms(text: Column | str) -> Column:
    """'m:ss.fff' lap or session time in milliseconds; NULL for any other text."""
    t = F.trim(_c(text))
    ok = t.rlike(_LAP_TIME)
    ms = (F.regexp_extract(t, _LAP_TIME, 1).cast("long") * 60000
          + F.regexp_extract(t, _LAP_TIME, 2).cast("long") * 1000
          + F.regexp_extract(t, _LAP_TIME, 3).cast("long"))
    return F.when(ok, ms)


def seconds_ms(text: Column | str) -> Column:
    """'s.fff' seconds in milliseconds; NULL for any other text."""
    t = F.trim(_c(text))
    ms = F.regexp_extract(t, _SECONDS, 1).cast("long") * 1000 + F.regexp_extract(t, _SECONDS, 2).cast("long")
    return F.when(t.rlike(_SECONDS), ms)


def duration_ms(text: Column | str) -> Column:
    """Pit-stop duration ('s.fff', or 'm:ss.fff' for a minute or more) in milliseconds."""
    return F.coalesce(seconds_ms(text), lap_time_ms(text))


def elapsed_ms(text: Column | str) -> Column:
    """Winner's elapsed race time 'h:mm:ss.fff' in milliseconds; NULL for any other text."""
    t = F.trim(_c(text))
    ok = t.rlike(_ELAPSED)
    ms = (F.regexp_extract(t, _ELAPSED, 1).cast("long") * 3600000
          + F.regexp_extract(t, _ELAPSED, 2).cast("long") * 60000
          + F.regexp_extract(t, _ELAPSED, 3).cast("long") * 1000
          + F.regexp_extract(t, _ELAPSED, 4).cast("long"))
    return F.when(ok, ms)


def gap_ms(text: Column | str) -> Column:
    """Gap to the winner '+s.fff' (or '+m:ss.fff') in milliseconds; NULL for any other text."""
    t = F.trim(_c(text))
    body = F.substring(t, 2, 1 << 20)
    return F.when(t.startswith("+"), F.coalesce(seconds_ms(body), lap_time_ms(body)))


def race_bucket(race_id: Column | str, width: int) -> Column:
    """Storage partition of a race-keyed row: consecutive race ids share a folder."""
    return F.floor(_c(race_id) / F.lit(width)).cast("long")

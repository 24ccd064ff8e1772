"""Column expressions shared by the builders.

All are built-in Spark expressions, so they stay inside whole-stage codegen,
and none depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from forum_warehouse.schemas import UNKNOWN_CREATOR

SECONDS_PER_DAY = 86400
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_unknown_creator(c: str | Column) -> Column:
    """A NULL creator id becomes the sentinel id; an empty id stays empty."""
    return F.coalesce(_col(c), F.lit(UNKNOWN_CREATOR))


def active_flag(c: str | Column) -> Column:
    """False for the sentinel creator id, true otherwise, NULL ids included."""
    return ~_col(c).eqNullSafe(F.lit(UNKNOWN_CREATOR))


def object_type_id(c: str | Column) -> Column:
    """Text before the first ``_`` of an id; the whole id when it has none."""
    return F.split_part(_col(c), F.lit("_"), F.lit(1))


def epoch_seconds_rounded(c: str | Column) -> Column:
    """Float epoch seconds rounded to whole seconds, half to even."""
    return F.bround(_col(c), 0).cast("long")


def epoch_to_timestamp(c: str | Column) -> Column:
    """Float epoch seconds to a whole-second UTC timestamp without zone."""
    return F.timestamp_add("SECOND", epoch_seconds_rounded(c), F.expr(_EPOCH_NTZ))


def epoch_to_date(c: str | Column) -> Column:
    """The UTC day of :func:`epoch_to_timestamp`."""
    return F.to_date(epoch_to_timestamp(c))


def date_to_epoch(c: str | Column) -> Column:
    """A day's UTC midnight as float epoch seconds."""
    return (F.unix_date(_col(c)).cast("long") * SECONDS_PER_DAY).cast("double")


def hour_start_epoch(day: str | Column, hour: str | Column) -> Column:
    """Epoch seconds of the start of a UTC hour given as ``YYYY-MM-DD`` text and an hour."""
    return F.unix_date(F.to_date(_col(day))).cast("long") * SECONDS_PER_DAY + _col(hour).cast("long") * 3600


def hour_start_ntz(day: str | Column, hour: str | Column) -> Column:
    """Start of a UTC hour as a timestamp without zone."""
    return F.timestamp_add("SECOND", hour_start_epoch(day, hour), F.expr(_EPOCH_NTZ))


def iso_weekday_from_epoch(seconds: Column) -> Column:
    """Weekday, Monday = 0, of a UTC instant given in whole epoch seconds."""
    return F.pmod(F.floor(seconds / SECONDS_PER_DAY) + 3, F.lit(7)).cast("int")


def utc_hour_from_epoch(seconds: Column) -> Column:
    """Hour of day, 0-23, of a UTC instant given in whole epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utf8_length(c: str | Column) -> Column:
    """Length in UTF-8 bytes."""
    return F.octet_length(_col(c))

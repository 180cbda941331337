"""Scalar cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def days_to_hours(c: Column) -> Column:
    return c * F.lit(24)


def truncate_to_int(c: Column) -> Column:
    """Float to whole number, toward zero."""
    return c.try_cast("long")


def parse_int_date(c: Column) -> Column:
    """A ``yyyyMMdd`` number as a date; null when it spells no real date."""
    text = c.cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def year_of(c: Column) -> Column:
    return F.year(c)


def days_since(c: Column, as_of: str) -> Column:
    """Whole days from a date up to ``as_of`` (a fixed date, not today)."""
    return F.datediff(F.to_date(F.lit(as_of)), c)


def multi_hot(c: Column, value: str) -> Column:
    """1 when the list holds exactly ``value``, else 0; null or empty lists give 0."""
    return F.when(F.array_contains(c, F.lit(value)), F.lit(1)).otherwise(F.lit(0))


def is_hex_key(c: Column, length: int = 32) -> Column:
    return F.coalesce(c.rlike(f"^[0-9a-f]{{{length}}}$"), F.lit(False))

"""Casting helpers that never fail a task on bad input (ANSI mode raises on bad casts)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tcast(value: Column | str, type_: str) -> Column:
    """``try_cast``: NULL instead of an error when the value does not convert."""
    col = F.col(value) if isinstance(value, str) else value
    return col.try_cast(type_)

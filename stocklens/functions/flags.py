"""Boolean flags parsed from ERP text fields. These expressions never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.functions.text import strip

# ERP values that mark inactive products, open order lines and goods in transit.
INACTIVE_VALUES = ("1", "inativo", "sim")
OPEN_STATUSES = ("Pendente", "Parcialm. Atend.")
IN_TRANSIT_VALUE = "sim"


def is_true(condition: Column) -> Column:
    """Return the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_inactive(raw: Column) -> Column:
    """Check whether the flag equals an inactive value, ignoring case and surrounding whitespace."""
    return is_true(F.lower(strip(raw)).isin(*INACTIVE_VALUES))


def is_open(status: Column) -> Column:
    """Check whether the status exactly matches one of ``OPEN_STATUSES``."""
    return status.isNotNull() & status.isin(*OPEN_STATUSES)


def is_in_transit(raw: Column) -> Column:
    """Check whether the free-text note contains ``IN_TRANSIT_VALUE`` anywhere, ignoring case."""
    return is_true(F.lower(raw).contains(IN_TRANSIT_VALUE))

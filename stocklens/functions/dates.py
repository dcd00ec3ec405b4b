"""Date parsing and calendar month expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.functions.evaluation import nested_literal
from stocklens.settings import Period

# Four-digit years outside this range are treated as data entry errors.
FIRST_YEAR, LAST_YEAR = "1678", "2261"
# Two-digit years at or above the pivot map to the 1900s.
CENTURY_PIVOT = "69"


def long_date(raw: Column) -> Column:
    """Parse a ``d/M/yyyy`` date; null if invalid, out of range or padded with whitespace."""
    is_well_formed = raw.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z")
    is_year_in_range = F.substring_index(raw, "/", -1).between(FIRST_YEAR, LAST_YEAR)
    return F.when(is_well_formed & is_year_in_range, F.try_to_date(raw, "d/M/yyyy"))


def short_date(raw: Column) -> Column:
    """Parse a ``d/M/yy`` date into 1969-2068; null if invalid or padded with whitespace."""
    is_well_formed = raw.rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z")
    month_offset = F.when(
        F.substring_index(raw, "/", -1) >= CENTURY_PIVOT, -1200
    ).otherwise(0)
    return F.when(
        is_well_formed, F.add_months(F.try_to_date(raw, "d/M/yy"), month_offset)
    )


def parse_purchase_date(raw: Column, four_digit_years: bool = False) -> Column:
    """Parse a lot's purchase date; null unless it uses the selected two- or four-digit year."""
    return long_date(raw) if four_digit_years else short_date(raw)


def in_period(date_col: Column, period: Period) -> Column:
    """Check whether a date falls in one of the period's months."""
    return date_col.between(period.first, period.last_day)


def month_index(date_col: Column) -> Column:
    """Return a month index in which consecutive calendar months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col)


def month_label(date_col: Column) -> Column:
    """Format a date as a report month label, such as ``March, 2024``."""
    return F.date_format(date_col, "MMMM, yyyy")


def period_months_array(period: Period) -> Column:
    """Return the period's months as an array literal in ascending order."""
    return nested_literal(period.months, "array<date>")

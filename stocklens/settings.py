"""Run configuration: the report date, derived calendar periods and purchasing rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

PRODUCT_KEY = ("product_code",)


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """A range of consecutive calendar months, each represented by its first day."""

    first: date
    length: int

    @classmethod
    def ending(cls, day: date, length: int) -> Period:
        """Return the period of ``length`` months up to and including the month of ``day``."""
        return cls(month_start(day, 1 - length), length)

    @property
    def months(self) -> list[date]:
        return [month_start(self.first, offset) for offset in range(self.length)]

    @property
    def last(self) -> date:
        return month_start(self.first, self.length - 1)

    @property
    def last_day(self) -> date:
        return month_start(self.first, self.length) - timedelta(days=1)

    @property
    def days(self) -> int:
        return (self.last_day - self.first).days + 1

    def shifted(self, months: int) -> Period:
        return Period(month_start(self.first, months), self.length)


class AbcLimits(NamedTuple):
    """Inclusive upper bounds on cumulative share for classes A and B."""

    a: float
    b: float


@dataclass(frozen=True)
class Settings:
    """Configuration for a run.

    Attributes:
        as_of: The report date. Its entire month is included, even days after this date.
        window_months: Months of sales shown in the report; also the target months of cover.
        history_months: Months of sales used for trends, forecasts and long-term ABC analysis.
        reorder_below: A product is flagged when its months of cover fall below this threshold.
        abc_qty, abc_value, abc_brand: Class thresholds for the three ABC columns.
        decimal_comma: Parse ``1.234,5`` as 1234 instead of rejecting it.
        long_purchase_years: Parse lot purchase dates with four-digit years instead of two-digit.
    """

    as_of: date
    window_months: int = 12
    history_months: int = 36
    reorder_below: int = 6
    abc_qty: AbcLimits = AbcLimits(0.20, 0.75)
    abc_value: AbcLimits = AbcLimits(0.35, 0.75)
    abc_brand: AbcLimits = AbcLimits(0.10, 0.20)
    decimal_comma: bool = False
    long_purchase_years: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.window_months <= self.history_months:
            raise ValueError("window_months must lie between 1 and history_months")

    @property
    def window(self) -> Period:
        return Period.ending(self.as_of, self.window_months)

    @property
    def previous_window(self) -> Period:
        """The window of last month's run, which ends with the last complete month."""
        return self.window.shifted(-1)

    @property
    def history(self) -> Period:
        return Period.ending(self.as_of, self.history_months)

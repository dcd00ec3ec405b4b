"""Quantity and price parsers and numeric helpers. All parsers return null for invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocklens.functions.text import strip

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,4}})?"
_SMALL_INTEGER = r"\A-?[0-9]{1,18}\z"
_DECIMAL_COMMA = r"[+-]?(?:[0-9]+|[0-9]{1,3}(?:\.[0-9]{3})++)(?:,[0-9]+)?"
_PRICE = r"[0-9]{1,9}(?:\.[0-9]{1,2})?"

# Matches zero with any exponent, and numbers too close to zero for a decimal cast to expand.
_ZERO = rf"[+-]?(?:0++\.?0*+|\.0++)(?:[eE][+-]?[0-9]++)?|{_MANTISSA}[eE]-0*+[0-9]{{5,}}"
# Matches mantissa digits after the 19th significant digit, which cannot affect a 64-bit result.
_SURPLUS_DIGIT = r"(\A[+-]?[0.]*+(?:[0-9]\.?){19}|\G(?!\A)\.?)[0-9]"


def _matches_pattern(raw: Column, pattern: str) -> Column:
    return raw.rlike(rf"(?U)\A\s*+(?:{pattern})\s*+\z")


def parse_quantity(raw: Column, decimal_comma: bool = False) -> Column:
    """Parse decimal or scientific notation as a long, truncating toward zero; null on overflow.

    With ``decimal_comma``, the Brazilian format (``1.234,5``) takes precedence where it matches.

    The value is cast via decimal rather than double, with excess digits zeroed so the cast never
    rounds up. Plain integers, which make up nearly all rows, take a fast path.
    """
    case_expr = F.when(raw.rlike(_SMALL_INTEGER), raw.cast("long"))
    if decimal_comma:
        integer_part = F.regexp_replace(strip(raw), r"\.|,.*", "")
        case_expr = case_expr.when(
            _matches_pattern(raw, _DECIMAL_COMMA), integer_part.try_cast("long")
        )
    decimal_value = F.regexp_replace(strip(raw), _SURPLUS_DIGIT, r"$1\0").try_cast(
        "decimal(38,19)"
    )
    return case_expr.when(_matches_pattern(raw, _ZERO), 0).when(
        _matches_pattern(raw, _NUMBER), decimal_value.try_cast("long")
    )


def quantity(raw: Column, decimal_comma: bool = False) -> Column:
    """Parse a quantity with the default used by all jobs: 0 for invalid or missing values."""
    return F.coalesce(parse_quantity(raw, decimal_comma), F.lit(0))


def has_fraction(raw: Column, decimal_comma: bool = False) -> Column:
    """Check whether a valid quantity has a non-zero fractional part, however small."""
    decimal_places = F.length(F.regexp_extract(raw, r"\.([0-9]*[1-9])", 1))
    trailing_zeros = F.length(F.regexp_extract(raw, r"\A[^.eE]*[1-9](0*)", 1))
    mantissa_scale = F.when(decimal_places > 0, decimal_places).otherwise(
        -trailing_zeros
    )
    exponent = F.regexp_substr(raw, F.lit(r"(?<=[eE])[+-]?[0-9]+")).cast("double")
    may_be_fractional = raw.rlike("[.eE]") & raw.rlike(r"\A[^eE]*[1-9]")
    is_fractional = may_be_fractional & (
        mantissa_scale > F.coalesce(exponent, F.lit(0))
    )
    if decimal_comma:
        return F.when(
            _matches_pattern(raw, _DECIMAL_COMMA), raw.rlike(",0*[1-9]")
        ).otherwise(is_fractional)
    return is_fractional


def parse_price(raw: Column) -> Column:
    """Parse an unsigned price with at most two decimal places."""
    return F.when(_matches_pattern(raw, _PRICE), strip(raw).cast("decimal(11,2)"))


def at_least_zero(value: Column) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_square(value: Column) -> Column:
    """Square a 64-bit integer using decimal arithmetic to avoid overflow."""
    decimal_value = value.cast("decimal(19,0)")
    return decimal_value * decimal_value


def widen_to_decimal(value: Column) -> Column:
    """Cast an integer to decimal so sums of 64-bit values cannot overflow."""
    return value.cast("decimal(38,0)")

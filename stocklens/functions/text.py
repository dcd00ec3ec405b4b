"""Whitespace handling and normalization of product codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with the Unicode White_Space property. Spark's trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _starts_with_non_whitespace(text: Column) -> Column:
    """Rule out leading whitespace by byte comparison, so most values skip the much slower trim."""
    return (text >= "!") & (text < "~")


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    is_trimmed = _starts_with_non_whitespace(text) & _starts_with_non_whitespace(
        F.substring(text, -1, 1)
    )
    return F.when(is_trimmed, text).otherwise(F.trim(text, F.lit(WHITE_SPACE)))


def strip_to_null(text: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.when(has_text(text), strip(text))


def has_text(text: Column) -> Column:
    """Check whether the value contains a non-whitespace character. Never returns null."""
    return text.isNotNull() & (
        _starts_with_non_whitespace(text) | (F.ltrim(text, F.lit(WHITE_SPACE)) != "")
    )


def normal_code(text: Column) -> Column:
    """Normalize a product code into a join key: trim and uppercase it, keeping leading zeros.

    The result is non-nullable; otherwise every join would evaluate it again to filter out nulls.
    """
    return F.coalesce(F.upper(strip(text)), F.lit(""))


def normal_name(text: Column) -> Column:
    """Normalize a product name for matching: lowercase and collapse whitespace; null if blank."""
    return F.regexp_replace(F.lower(strip_to_null(text)), r"(?U)\s+", " ")


def strip_accents(name: Column) -> Column:
    """Remove Portuguese accents from a lowercase name, since data entry often omits them."""
    return F.translate(name, "áàâãéêíóôõúüçºª", "aaaaeeiooouucoa")


def word_stems(name: Column) -> Column:
    """Truncate a normalized name's words to four letters and sort them, leaving numbers intact.

    Names that differ only in word order, abbreviations or suffixes have the same stems.
    """
    stems = F.regexp_replace(name, r"(\p{L}{1,4})\p{L}*\.?", "$1")
    return F.array_join(F.array_sort(F.split(stems, " ")), " ")

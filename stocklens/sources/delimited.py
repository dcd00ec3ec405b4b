"""Parse delimited export text into named string columns using each file's header.

Both file readers use this parser, so they return the same *export lines* schema:

``folder``, ``source``, ``src_order``
    The line's origin and position.
``line_state``
    ``ok``; ``malformed`` if it has more fields than the header; ``unreadable`` or ``no_line``
    on a placeholder row that keeps a file without lines visible to the audit.
``text``
    The raw line.
``missing_columns``
    Required columns missing from the file, sorted and comma-separated; null if none.
``brand_from``, ``date_from``, ``inactive_from``
    Whether these optional columns were resolved by ``name``, by ``position`` or not (``none``).
``has_header``
    Whether the file has a header line.
the ``CANONICAL_COLUMNS``
    Raw string values; null if the source or file does not have the column.
"""

from __future__ import annotations

import re
from dataclasses import asdict
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.evaluation import (
    ColumnSteps,
    nested_literal,
    evaluate_once,
    apply_column_steps,
)
from stocklens.sources.layouts import (
    LAYOUTS,
    NULL_TOKENS,
    SEPARATOR,
    CANONICAL_COLUMNS,
    Field,
)

_FILE_METADATA_COLUMNS = (
    "missing_columns",
    "brand_from",
    "date_from",
    "inactive_from",
    "has_header",
)
PARSED_COLUMNS = (
    "folder",
    "source",
    "src_order",
    "line_state",
    *_FILE_METADATA_COLUMNS,
    *CANONICAL_COLUMNS,
)
LINE_COLUMNS = (*PARSED_COLUMNS, "text")

_QUOTED_CONTENT_PATTERN = r'(?:[^"\n]++|"")*+'
_FIELD_PATTERN = rf'("{_QUOTED_CONTENT_PATTERN}"|[^{SEPARATOR}]*+)[{SEPARATOR}]'
# Matches from a quoted field's opening quote, or the previous match, through the next quote. The
# groups capture the text in between and, if that quote is escaped by doubling, one literal quote.
_QUOTED_SEGMENT_PATTERN = (
    rf'(?md)(?:^"(?={_QUOTED_CONTENT_PATTERN}"$)|\G(?!^))([^"\n]*+)"("?)'
)

# Each source's field spec for every canonical column, passed to Spark as a literal.
_ABSENT_FIELD = Field(headers=(), required=False)
_FIELDS_BY_SOURCE = {
    source: [
        {"name": n, **asdict(layout.fields.get(n, _ABSENT_FIELD))}
        for n in CANONICAL_COLUMNS
    ]
    for source, layout in LAYOUTS.items()
}
_FIELDS_TYPE = "map<string, array<struct<name:string, headers:array<string>, required:boolean, position:int>>>"


def split_lines(text: Column) -> Column:
    """Split file contents into non-empty lines, handling both LF and CRLF endings.

    Splitting on a single literal character avoids a JVM regex match at every byte of the file.
    """
    return F.array_remove(
        F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n"), ""
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. Quotes are literal unless they enclose a whole field.

    The few lines with quotes are unquoted as a newline-joined string of fields. Using
    ``transform`` instead would disable whole-stage codegen for all lines.
    """
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(SEPARATOR)), F.lit(_FIELD_PATTERN)
    )
    unquoted = F.regexp_replace(
        F.array_join(fields, "\n"), _QUOTED_SEGMENT_PATTERN, "$1$2"
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, re.escape(SEPARATOR))
    )


def resolve_columns(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``header`` with resolved column positions and file metadata."""
    return apply_column_steps(files_df, _header_steps()).drop("header", "found")


def parse_lines(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse rows with ``text``, ``readable`` and resolved header metadata into export lines."""
    return apply_column_steps(lines_df, _line_steps()).select(
        *LINE_COLUMNS, *passthrough_cols
    )


@cache
def _header_steps() -> ColumnSteps:
    header, resolved = F.col("header"), F.col("found")

    def resolve_field(field: Column) -> Column:
        positions = F.transform(
            field.headers, lambda name: F.array_position(header, name)
        )
        name_position = F.get(F.array_remove(positions, 0), 0).cast("int")
        position = F.coalesce(
            name_position, F.when(F.size(header) >= field.position, field.position)
        )
        origin = F.when(name_position.isNotNull(), "name").when(
            position.isNotNull(), "position"
        )
        return F.struct(
            position.alias("place"),
            origin.otherwise("none").alias("origin"),
            F.when(field.required & position.isNull(), field["name"]).alias("missing"),
        )

    fields = nested_literal(_FIELDS_BY_SOURCE, _FIELDS_TYPE)[F.col("source")]
    missing_columns = F.array_join(F.sort_array(resolved.missing), ",")
    file_metadata = {
        "n_columns": F.size(header),
        "places": resolved.place,
        "missing_columns": F.nullif(missing_columns, F.lit("")),
        "brand_from": resolved.origin[CANONICAL_COLUMNS.index("brand")],
        "date_from": resolved.origin[CANONICAL_COLUMNS.index("last_purchase_date")],
        "inactive_from": resolved.origin[CANONICAL_COLUMNS.index("is_inactive")],
        "has_header": header.isNotNull(),
    }
    return (
        {"header": evaluate_once(split_fields(header))},
        {"found": evaluate_once(F.transform(fields, resolve_field))},
        file_metadata,
    )


@cache
def _line_steps() -> ColumnSteps:
    fields = F.col("fields")
    positions = F.col("places")
    null_tokens = nested_literal(NULL_TOKENS, "array<string>")
    raw_values = {
        name: F.try_element_at(fields, positions[i])
        for i, name in enumerate(CANONICAL_COLUMNS)
    }
    normalized_values = {
        name: _null_if_missing(F.col(name), null_tokens) for name in raw_values
    }
    line_state = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("text").isNull(), "no_line")
        .when(F.size(fields) > F.col("n_columns"), "malformed")
        .otherwise("ok")
    )
    return (
        {"fields": evaluate_once(split_fields(F.col("text")))},
        raw_values,
        normalized_values,
        # This also starts a new generated method. Otherwise, combined with the callers' parsing,
        # the method would be too large for the JVM to compile.
        {"line_state": evaluate_once(line_state)},
    )


def _null_if_missing(value: Column, null_tokens: Column) -> Column:
    """Replace null tokens with null. A length check skips the lookup for most values."""
    exceeds_token_length = F.octet_length(value) > max(
        len(token.encode()) for token in NULL_TOKENS
    )
    return F.when(exceeds_token_length | ~F.array_contains(null_tokens, value), value)


def is_well_formed() -> Column:
    """Return a predicate for non-placeholder lines with no more fields than their header."""
    return F.col("line_state") == "ok"


def is_usable() -> Column:
    """Return a predicate for well-formed lines whose file has all required columns."""
    return is_well_formed() & F.col("missing_columns").isNull()

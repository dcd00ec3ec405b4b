"""Report layout: column order, sheet headers and display labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators.sales import month_column
from stocklens.settings import Period
from stocklens.sources.tables import empty_table

# The sheet's headers before and after the month columns, in sheet order.
LEADING_HEADERS = {
    "product_code": "Código Produto",
    "product_name": "Nome Produto",
    "brand": "Marca",
    "is_inactive": "Inativo",
    "in_transit": "Em Trânsito",
    "lot_count": "Qtd. Lotes",
    "expiry": "Validade",
    "po_number": "Ordem de Compra",
    "incoming_qty": "Qtd a Receber",
    "total_balance": "Saldo Total",
    "cover_months": "Tempo de Estoque",
    "reorder": "Comprar(S/N)",
    "purchase_qty": "Unidade de Compra",
    "last_purchase_date": "Data Última Compra",
    "abc_qty": "ABC Qtd",
    "abc_value": "ABC Valor",
    "abc_brand": "ABC MARCA Qtd",
}
TRAILING_HEADERS = {
    "active_month_avg": "Media",
    "total_qty": "Total",
    "available_qty": "Qtde Disponível",
}
# Month headers are in English regardless of locale.
MONTH_NAMES = "January February March April May June July August September October November December".split()

# Report column types; unlisted columns default to long.
_TYPES = {
    **dict.fromkeys(
        ["product_code", "product_name", "brand", "expiry", "po_number"], "string"
    ),
    **dict.fromkeys(["abc_qty", "abc_value", "abc_brand"], "string"),
    **dict.fromkeys(["is_inactive", "in_transit", "reorder"], "boolean"),
    "last_purchase_date": "date",
}


def sheet_headers(period: Period) -> dict[str, str]:
    """Map each report column to its header, in sheet order."""
    month_headers = {
        month_column(m): f"{MONTH_NAMES[m.month - 1]}, {m.year}" for m in period.months
    }
    return {**LEADING_HEADERS, **month_headers, **TRAILING_HEADERS}


def report_columns(period: Period) -> list[str]:
    """Return the sheet's columns followed by ``position``, the row sort key."""
    return [*sheet_headers(period), "position"]


def create_empty_report(spark: SparkSession, period: Period) -> DataFrame:
    """Return an empty DataFrame with the report schema, used when a run is rejected."""
    fields = (f"{name} {_TYPES.get(name, 'long')}" for name in report_columns(period))
    return empty_table(spark, ", ".join(fields))


def format_report(report: DataFrame) -> DataFrame:
    """Replace boolean flags with display labels and null averages with a dash."""

    def format_flag(column: str, true_label: str, false_label: str) -> Column:
        return F.when(F.col(column), true_label).otherwise(false_label)

    return report.withColumns(
        {
            "is_inactive": format_flag("is_inactive", "Inativo", "Ativo"),
            "in_transit": format_flag("in_transit", "Sim", "Não"),
            "reorder": format_flag("reorder", "Sim", "Não"),
            "active_month_avg": F.coalesce(
                F.col("active_month_avg").cast("string"), F.lit("-")
            ),
        }
    )

"""Format, file names and header mappings for the four ERP exports."""

from __future__ import annotations

from dataclasses import dataclass

ENCODING = "ISO-8859-1"
SEPARATOR = "|"
# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")


@dataclass(frozen=True)
class Field:
    """A column spec, resolved by the first match in ``headers`` with ``position`` as a fallback."""

    headers: tuple[str, ...]
    required: bool = True
    position: int | None = None


@dataclass(frozen=True)
class Layout:
    """An export's file name and its field specs, keyed by canonical column name."""

    file_name: str
    fields: dict[str, Field]


def _required(*headers: str) -> Field:
    return Field(headers)


def _optional(*headers: str, position: int | None = None) -> Field:
    return Field(headers, required=False, position=position)


# File names and headers exactly as the ERP writes them.
LAYOUTS = {
    "sales": Layout(
        "TI-PBI_VendasProdutos.txt",
        {
            "product_code": _required("Código Prod/Serv"),
            "product_name": _optional("Nome Prod/Serv"),
            "brand": _required("Marca"),
            "quantity": _required("Quantidade"),
            "invoice_date": _required("Data Emissão NF"),
        },
    ),
    "stock": Layout(
        "CF_TI-PBI_Estoque.txt",
        {
            "product_code": _required("Código Produto"),
            "product_name": _required("Nome do Produto"),
            "brand": _required("Marca"),
            "available_qty": _required("Qtde Disponível"),
            "is_inactive": _optional("Inativo"),
        },
    ),
    "orders": Layout(
        "TI-PBI_ItensOrdensCompras.txt",
        {
            "status": _required("Situação"),
            "product_code": _required("Cód.Pr.Sv."),
            "product_name": _optional("Produto/Sv."),
            "po_number": _required("Nr.OC"),
            "in_transit": _required("Em Trânsito"),
        },
    ),
    "lots": Layout(
        "TI-PBI_EstoqueLote.txt",
        {
            "product_code": _required("Código Produto"),
            "product_name": _required("Nome do Produto"),
            "brand": _optional("Marca"),
            "lot_no": _optional("Lote"),
            "expiry": _required("Validade"),
            "lot_qty": _required("S", "Disponível"),
            "bin_code": _optional("Local"),
            "last_purchase_date": _optional("Data Última Compra", position=8),
        },
    ),
}

ALL_SOURCES = tuple(LAYOUTS)
CANONICAL_COLUMNS = tuple(
    dict.fromkeys(name for layout in LAYOUTS.values() for name in layout.fields)
)

"""CSV export of the report for buyers, with Portuguese headers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.filesystem import FileSystem, join_path
from stocklens.operators.layout import sheet_headers
from stocklens.settings import Period
from stocklens.sinks.report_runs import checked_stamp, saving

# Stay below the spreadsheet limit of 1,048,576 rows.
ROWS_PER_FILE = 1_000_000
# Spreadsheet applications only detect UTF-8 if the file starts with a BOM.
BYTE_ORDER_MARK = "\ufeff"


def write_sheet(report_df: DataFrame, window: Period, folder: str, stamp: str) -> str:
    """Write the output of ``format_report`` as CSV files whose names sort in report order.

    Returns the output folder, ``Relatorio_<stamp>``, which appears only once the write completes.
    An existing export with the same timestamp is renamed to ``_superseded_...``. Raises
    ``SaveError`` if the write fails.
    """
    name = f"Relatorio_{checked_stamp(stamp)}"
    output_path = join_path(folder, name)
    attempt_id = f"{name}_{uuid.uuid4().hex}"
    staging_path = join_path(folder, f"_draft_{attempt_id}")
    fs = FileSystem(report_df.sparkSession)
    headers = sheet_headers(window)
    first_column = next(iter(headers))
    headers[first_column] = BYTE_ORDER_MARK + headers[first_column]
    sheet_df = report_df.orderBy("position").select(
        *(F.col(name).alias(header) for name, header in headers.items())
    )
    with saving(f"sheet {stamp}", folder):
        sheet_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).csv(
            staging_path,
            sep=";",
            header=True,
            escape='"',
            dateFormat="dd/MM/yyyy",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )
        if fs.exists(output_path):
            fs.rename(output_path, join_path(folder, f"_superseded_{attempt_id}"))
        fs.rename(staging_path, output_path)
    return output_path

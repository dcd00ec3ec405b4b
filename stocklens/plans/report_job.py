"""End-to-end report job: read a folder of export files and save a report run."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stocklens.functions.evaluation import nested_literal
from stocklens.operators import audit, layout, report
from stocklens.operators.loading import validate_folders, load_for_report
from stocklens.plans.common import Outputs
from stocklens.settings import Settings
from stocklens.sinks.report_runs import ReportRuns, checked_stamp, run_stamp
from stocklens.sinks.sheet import write_sheet
from stocklens.sources.folder import ExportFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOutcome:
    """Result of a run: the saved ``report``, or the validation failure reason in ``refusal``.

    ``unreadable_pieces`` lists unreadable export parts by source; the report excludes their rows.
    """

    stamp: str
    audit: list[Row]
    unreadable_pieces: dict[str, list[str]]
    refusal: str | None = None
    report: DataFrame | None = None

    @property
    def succeeded(self) -> bool:
        return self.refusal is None


def run_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: Settings,
    stamp: str | None = None,
    with_sheet: bool = False,
) -> RunOutcome:
    """Read and audit the exports in ``input_dir``, then build and save the report.

    Writes the audit, the report (under its run stamp) and optionally the buyers' spreadsheet to
    ``output_dir``. Insufficient data sets ``refusal``; a failed save raises ``SaveError``.
    """
    input_dir = input_dir.strip()
    output_dir = output_dir.strip()
    if not input_dir or not output_dir:
        raise ValueError("the input and output folders must not be blank")
    stamp = checked_stamp(stamp) if stamp else run_stamp()

    exports = ExportFolder(spark, input_dir)
    loaded = load_for_report(exports, settings)
    unreadable = exports.unreadable_pieces
    unreadable_col = nested_literal(unreadable, "map<string, array<string>>")[
        F.col("source")
    ]
    audit_df = loaded.audit.withColumn("unreadable_pieces", unreadable_col)
    audit_df = Outputs(spark, output_dir).save(f"audit_{stamp}", audit_df)
    audit_rows = audit_df.select(*audit.AUDIT_COLUMNS).collect()
    for audit_row in audit_rows:
        _log_source_audit(audit_row)

    failure_reason = validate_folders(loaded._replace(audit=audit_df)).first().reason
    if failure_reason:
        log.error("no report for %s: %s", input_dir, failure_reason)
        return RunOutcome(stamp, audit_rows, unreadable, refusal=failure_reason)
    for row in audit.build_run_warnings(audit_df).collect():
        log.warning("%s: %s", row.source, row.warning)

    runs = ReportRuns(spark, output_dir)
    report_df = report.inventory_report(loaded.sources, settings)
    log.info("report as of %s built", settings.as_of)
    runs.write_report(report_df, stamp)
    saved_df = runs.read(stamp)
    if with_sheet:
        path = write_sheet(
            layout.format_report(saved_df), settings.window, output_dir, stamp
        )
        log.info("sheet written to %s", path)
    return RunOutcome(stamp, audit_rows, unreadable, report=saved_df)


def _log_source_audit(audit_row: Row) -> None:
    if audit_row.state != "ok":
        log.error(
            "%s: %s %s",
            audit_row.source,
            audit_row.state,
            audit_row.missing_columns or "",
        )
        return
    log.info(
        "%s: loaded %d lines; dropped %d overlong and %d without a code",
        audit_row.source,
        audit_row.n_rows,
        audit_row.n_malformed,
        audit_row.n_null_keys,
    )

"""Load, audit and report on raw export files from multiple branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import audit, cleaning, loading, report, transfers
from stocklens.plans.common import DEFAULTS, Outputs, Tables
from stocklens.scratch import checkpoint, materialize
from stocklens.settings import Settings
from stocklens.sinks.branches import write_by_folder
from stocklens.sources.delimited import PARSED_COLUMNS, is_usable, is_well_formed
from stocklens.sources.digest import ScanSpec
from stocklens.sources.file_table import ExportTable
from stocklens.sources.layouts import LAYOUTS
from stocklens.sources.tables import Sources


def scan_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Read all sales files as string columns, quarantining overlong lines and unreadable files."""
    # Parse once for both valid and rejected lines; only rejected lines keep their raw text.
    text = F.when(~is_well_formed(), F.col("text")).alias("text")
    fields = LAYOUTS["sales"].fields
    scan_spec = ScanSpec(["folder", "source", "src_order", "line_state", text, *fields])
    lines = _files(spark, data_dir, settings).read(scan_spec, ["sales"])
    Outputs(spark, output_dir).set_aside("scan_problems", audit.scan_problems(lines))
    line_no = F.col("src_order").alias("line_no")
    return lines.filter(is_well_formed()).select("folder", line_no, *fields)


def conform_columns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stage all four export types under a common schema, partitioned by source."""
    staged = loading.conform_columns(_files(spark, data_dir, settings), settings)
    return Outputs(spark, output_dir).save("export_lines", staged, "source")


def resolve_optional_columns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Load lot files with schema drift, logging files that are skipped or have no brand."""
    scan_spec = ScanSpec([name for name in PARSED_COLUMNS if name != "product_name"])
    lines = _files(spark, data_dir, settings).read(scan_spec, ["lots"])
    header_issues = audit.find_header_issues(audit.check_lines(lines, settings))
    Outputs(spark, output_dir).set_aside("lot_file_log", header_issues)
    return cleaning.clean_lots(lines.filter(is_usable()), settings).select(
        "folder",
        F.col("src_order").alias("line_no"),
        "product_code",
        "brand",
        "expiry",
        "lot_qty",
        "last_purchase_date",
        "date_from",
    )


def source_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the load status and invalid value counts for each folder and source."""
    findings = _audit(spark, data_dir, settings).select(*audit.AUDIT_COLUMNS)
    return Outputs(spark, output_dir).save("source_audit", findings)


def report_gate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each folder's exports are sufficient for a report, with the reason if not."""
    return audit.check_report_readiness(_audit(spark, data_dir, settings)).drop(
        "n_rows"
    )


def branch_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one report per branch folder, and record the folders that were skipped and why.

    All folders share one query plan, so neither many small branches nor one very large branch
    needs special handling.
    """
    outputs = Outputs(spark, output_dir)
    sources = _load_valid_branches(_files(spark, data_dir, settings), outputs, settings)
    reports = materialize(report.inventory_report(sources, settings, within=["folder"]))
    write_by_folder(reports, outputs.table("branch_reports"))
    return reports


def branch_stock_transfers(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Cover each branch's shortages from other branches' surplus, leaving the rest to purchase."""
    files = _files(spark, data_dir, settings)
    sources = _load_valid_branches(files, Outputs(spark, output_dir), settings)
    return transfers.allocate_transfers(
        transfers.compute_shortages_and_surpluses(sources, settings.window)
    )


def report_run_warnings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the data missing from each folder's successful report, such as orders or lot brands."""
    return audit.build_run_warnings(checkpoint(_audit(spark, data_dir, settings)))


def _load_valid_branches(
    files: ExportTable, outputs: Outputs, settings: Settings
) -> Sources:
    loaded = loading.load_for_report(files, settings)
    validation = outputs.save("folder_gate", loading.validate_folders(loaded))
    outputs.set_aside(
        "skipped_folders",
        validation.filter("NOT can_report").select("folder", "reason"),
    )
    return loading.filter_valid_sources(loaded.sources, validation)


def _files(spark: SparkSession, data_dir: str, settings: Settings) -> ExportTable:
    return ExportTable(Tables(spark, data_dir, settings).raw("export_files"))


def _audit(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return audit.audit_exports(_files(spark, data_dir, settings), settings)

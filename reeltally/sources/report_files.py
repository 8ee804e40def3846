"""Publish reports as CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, to_csv, when

from reeltally.operators.reports import REPORTS
from reeltally.sources.dump_formats import LOSSLESS_CSV_OPTIONS
from reeltally.storage.folders import Folder


def write_report_files(reports: DataFrame, folder: Folder) -> None:
    """Write ``<report>.csv``, with a header, for each report from ``build_reports``.

    Reports are small top-N lists, so they are collected to the driver to control the exact file
    name. Each file atomically replaces the previous version.
    """
    line = coalesce(
        *[
            when(
                col("report") == spec.name,
                to_csv(struct(*spec.columns), LOSSLESS_CSV_OPTIONS),
            )
            for spec in REPORTS
        ]
    )
    rows = sorted(reports.select("place", "report", line.alias("line")).collect())
    for report in REPORTS:
        lines = [
            ",".join(report.columns),
            *(row.line for row in rows if row.report == report.name),
        ]
        folder.write_text(
            f"{report.name}.csv", "".join(f"{ln}\n" for ln in lines), replace=True
        )

"""The history report export (one sheet, every cell text) as typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.functions.dates import parse_date, parse_timestamp


def report_data_rows(report: DataFrame) -> DataFrame:
    """Data rows of the export with ``edit_ts`` parsed.

    A data row has a deal id and an edit date in ``M/d/yyyy h:mm AM`` or
    ISO form; blank rows and footer rows (title, notice, run and company lines,
    which fill only the first cell) drop.
    """
    parsed = report.withColumn("edit_ts", parse_timestamp(F.col("edit_date")))
    return parsed.filter(F.col("opportunity_id").isNotNull() & F.col("edit_ts").isNotNull())


def typed_report_rows(report: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Data rows renamed onto the history columns, dates parsed, values raw.

    Columns of ``report`` listed in ``keep`` come first, as they are.
    """
    return report_data_rows(report).select(
        *keep, "opportunity_id", F.col("field_event").alias("field"), "old_value", "new_value",
        "stage_name", parse_date(F.col("created_date")).alias("created_date"), "edit_ts",
        F.col("opportunity_owner").alias("owner_name"), "account_country")

"""The partner report export: ids of deals sold with a partner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelspark.operators.clean import drop_incomplete
from funnelspark.sources.tables import read_table


def exclusion_ids(partner_rows: DataFrame) -> DataFrame:
    """Distinct deal ids of complete rows.

    Any row with a null cell drops, which removes the export's blank and footer
    rows (only their first cell holds text); ids are compared exactly.
    """
    return drop_incomplete(partner_rows).select("opportunity_id").distinct()


def partner_exclusion_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of partner deals, read from ``partner_report``."""
    return exclusion_ids(read_table(spark, data_dir, "partner_report")).select(
        F.col("opportunity_id"))

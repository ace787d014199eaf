"""Small relational building blocks used across the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelspark.funnel import DEFAULT_FUNNEL, Funnel


def distinct_ids(df: DataFrame, key: str = "opportunity_id") -> DataFrame:
    """Distinct deal ids (a map-side-combined aggregation)."""
    return df.select(key).distinct()


def union_ids(left: DataFrame, right: DataFrame, key: str = "opportunity_id") -> DataFrame:
    """Distinct union of two sets of deal ids."""
    return left.select(key).union(right.select(key)).distinct()


def append_rows(df: DataFrame, extra: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing on either side become null."""
    return df.unionByName(extra, allowMissingColumns=True)


def order_report(df: DataFrame, stage_col: str = "FromStage", by: tuple[str, ...] = (),
                 funnel: Funnel = DEFAULT_FUNNEL) -> DataFrame:
    """Add ``position`` (funnel rank of the stage) and sort by ``by`` then position.

    The position column keeps the funnel order visible to readers that do not
    preserve row order.
    """
    out = df.withColumn("position", funnel.rank(F.col(stage_col)).cast("int"))
    return out.orderBy(*by, "position")


def stage_attributes(df: DataFrame, col: str, funnel: Funnel = DEFAULT_FUNNEL, prefix: str = "") -> DataFrame:
    """Add the stage's funnel rank, win probability and report label (null off the funnel)."""
    c = F.col(col)
    return df.withColumns({f"{prefix}rank": funnel.rank(c).cast("int"),
                           f"{prefix}probability": funnel.probability(c).cast("int"),
                           f"{prefix}label": funnel.label(c)})


def non_null_counts(df: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """Per key group: ``rows`` and the non-null count of every other (or listed) column."""
    columns = columns or [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"), *[F.count(c).alias(c) for c in columns])


def filter_fiscal_years(df: DataFrame, years, col: str = "fiscal_year") -> DataFrame:
    return df.filter(F.col(col).isin(list(years)))

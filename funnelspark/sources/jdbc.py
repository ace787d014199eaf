"""SQL databases through Spark's JDBC source and sink."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types for report tables: bounded text keeps keys comparable in every
# database (some map unbounded strings to CLOB, which cannot be compared).
REPORT_COLUMN_TYPES = "FromStage VARCHAR(128), ToStage VARCHAR(256)"


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound=None, upper_bound=None, num_partitions: int | None = None,
              properties: dict | None = None) -> DataFrame:
    """Read a table or a parenthesised query; with a partition column the read is
    split into ``num_partitions`` parallel range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def quantile_cuts(spark: SparkSession, url: str, table: str, column: str, parts: int,
                  properties: dict | None = None, quote: str = '"') -> list[int]:
    """Values of a whole-number column that cut the table into ``parts`` ranges of similar size.

    The database finds them itself: each cut is the value at one place of the column's order,
    which an index answers without reading rows. Repeated values never straddle a cut, so a
    column with few values gives fewer ranges, and none is empty. ``quote`` is the
    database's quotation mark for names.
    """
    name = f"{quote}{column}{quote}"
    rows = scan_jdbc(spark, url, f"(SELECT COUNT({name}) AS total_rows FROM {table}) all_rows", properties=properties).first()[0]
    places = sorted({rows * i // parts for i in range(1, parts)} - {0})
    if not places:
        return []
    at = (f"(SELECT {name} AS cut_value FROM {table} WHERE {name} IS NOT NULL ORDER BY {name} "
          "OFFSET {} ROWS FETCH NEXT 1 ROWS ONLY) cut_rows")
    cuts = reduce(DataFrame.unionAll, [scan_jdbc(spark, url, at.format(p), properties=properties) for p in places])
    lowest = scan_jdbc(spark, url, f"(SELECT MIN({name}) AS cut_value FROM {table}) first_rows", properties=properties).first()[0]
    return sorted({int(r[0]) for r in cuts.collect()} - {int(lowest)})      # one row per range


def scan_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, cuts: list[int],
                     properties: dict | None = None, quote: str = '"') -> DataFrame:
    """Read a table in parallel, one partition for each range between ``cuts``; nulls come with the first."""
    name = f"{quote}{column}{quote}"
    ranges = [" AND ".join([*([f"{name} >= {low}"] if low is not None else []), *([f"{name} < {high}"] if high is not None else [])])
              for low, high in zip([None, *cuts], [*cuts, None])]
    ranges[0] = f"({ranges[0]}) OR {name} IS NULL" if cuts else "1 = 1"
    return spark.read.jdbc(url, table, predicates=ranges, properties=properties)


def range_number(value: Column, cuts: list[int]) -> Column:
    """The place, from 0, of the range that a value lies in."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<bigint>"), lambda cut: cut <= value))


def table_exists(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> bool:
    try:
        scan_jdbc(spark, url, f"(SELECT 1 AS one FROM {table} WHERE 1 = 0) probe", properties=properties).schema
        return True
    except Exception as exc:   # the source reports a missing table as a generic error
        if "does not exist" in str(exc) or "JDBC_EXTERNAL_ENGINE_SYNTAX_ERROR" in str(exc):
            return False
        raise


def sink_jdbc_append(df: DataFrame, url: str, table: str, properties: dict | None = None,
                     column_types: str | None = REPORT_COLUMN_TYPES, batch_size: int = 1000) -> None:
    """Append rows to a SQL table in batched inserts (creating it when missing)."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table) \
               .option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()

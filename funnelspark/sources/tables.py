"""Declared schemas of the CRM tables and a reader that applies them.

Reading with a declared schema (never inference) keeps the column types
stable across loads and lets Parquet prune columns and push filters into the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (ArrayType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, B = StringType(), LongType(), IntegerType(), DoubleType(), BooleanType()
TS, DT = TimestampNTZType(), DateType()

# One logged edit of one field of one deal, as the backup database loads it.
STAGE_HISTORY = _schema(
    ("history_id", L), ("opportunity_id", S), ("edit_ts", TS), ("field", S), ("old_value", S),
    ("new_value", S), ("synced_ts", TS))

# One deal.
OPPORTUNITIES = _schema(
    ("opportunity_id", S), ("owner_id", L), ("type", S), ("name", S), ("stage_name", S),
    ("created_ts", TS), ("last_modified_ts", TS), ("account_country", S))

# One CRM user.
SALES_USERS = _schema(
    ("user_id", L), ("name", S), ("role", S), ("is_active", B))

# Report export of deal history: every cell is text.
HISTORY_REPORT = _schema(
    ("opportunity_id", S), ("opportunity_name", S), ("opportunity_owner", S),
    ("stage_name", S), ("type", S), ("account_country", S), ("created_date", S),
    ("edit_date", S), ("field_event", S), ("old_value", S), ("new_value", S),
    ("probability_pct", S))

# Report export of deals sold with a partner: every cell is text.
PARTNER_REPORT = _schema(
    ("opportunity_id", S), ("opportunity_name", S), ("partner", S), ("partner_role", S),
    ("account_name", S), ("billing_country", S), ("created_date", S))

# Stored conversion-rate records.
RATE_RECORDS = _schema(
    ("id", S), ("from_date", DT), ("to_date", DT), ("report_date", DT), ("from_stage", S),
    ("to_stage", S), ("conversion_rate", D), ("numerator", L), ("denominator", L),
    ("created_ts", TS))

# The record service's paged query result.
RATE_RECORD_PAGES = _schema(
    ("locator", S), ("next_locator", S), ("done", B), ("total_size", L),
    ("records", ArrayType(_schema(("Id", S), ("ConversionRate__c", D), ("type", S)))))

# Shared order tables, used for the stand-in stage log.
ORDERS = _schema(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", TS), ("o_orderpriority", S))
LINEITEM = _schema(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I),
    ("l_quantity", D), ("l_extendedprice", D), ("l_discount", D), ("l_tax", D),
    ("l_returnflag", S), ("l_linestatus", S), ("l_shipdate", TS))

SCHEMAS: dict[str, StructType] = {
    "stage_history": STAGE_HISTORY,
    "opportunities": OPPORTUNITIES,
    "sales_users": SALES_USERS,
    "history_report": HISTORY_REPORT,
    "partner_report": PARTNER_REPORT,
    "rate_records": RATE_RECORDS,
    "rate_record_pages": RATE_RECORD_PAGES,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


class JdbcSource:
    """The tables of a SQL database, read through Spark's JDBC source.

    Any job accepts a ``JdbcSource`` wherever it takes a data folder. Tables
    listed in ``partitions`` (name -> (column, lower, upper, parts)) are read
    with that many parallel range queries, or, without bounds (name -> (column, parts)),
    in ranges that hold similar numbers of rows; filters and column selections of
    the jobs are pushed into the queries. Timestamps are read zone-less and
    every column is cast to its declared type.
    """

    def __init__(self, url: str, properties: dict | None = None,
                 partitions: dict[str, tuple] | None = None, names: dict[str, str] | None = None):
        self.url = url
        self.properties = dict(properties or {})
        self.partitions = dict(partitions or {})
        self.names = dict(names or {})

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        from pyspark.sql import functions as F

        from funnelspark.sources.jdbc import quantile_cuts, scan_jdbc, scan_jdbc_ranges
        partition = self.partitions.get(name, (None, None, None, None))
        props = {"preferTimestampNTZ": "true", **self.properties}
        table = self.names.get(name, name)
        if len(partition) == 2:
            column, parts = partition
            cuts = quantile_cuts(spark, self.url, table, column, parts, props)
            df = scan_jdbc_ranges(spark, self.url, table, column, cuts, props)
        else:
            df = scan_jdbc(spark, self.url, table, *partition, props)
        by_lower = {c.lower(): c for c in df.columns}
        return df.select(*[F.col(f"`{by_lower[f.name.lower()]}`").cast(f.dataType).alias(f.name)
                           for f in SCHEMAS[name].fields])


def read_table(spark: SparkSession, data_dir, name: str) -> DataFrame:
    """Read table ``name`` with its declared schema: ``<data_dir>/<name>.parquet`` for a
    folder, or the database table for a :class:`JdbcSource`."""
    if isinstance(data_dir, JdbcSource):
        return data_dir.read(spark, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder (or one :class:`JdbcSource`)."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)


def write_jdbc_tables(spark: SparkSession, data_dir: str, url: str, names, properties: dict | None = None) -> None:
    """Copy tables of a folder into a SQL database (strings as bounded VARCHARs so the
    database can compare them in pushed filters; zone-less times as TIMESTAMP).

    Some drivers reject the null text cells Spark binds with its default string
    type (Derby does); fill or drop them first for such databases.
    """
    from pyspark.sql import functions as F
    from pyspark.sql.types import StringType

    declared = {StringType: "VARCHAR(4000)", TimestampNTZType: "TIMESTAMP", DateType: "DATE"}
    for name in names:
        schema = SCHEMAS[name]
        types = ", ".join(f"{f.name} {declared[type(f.dataType)]}" for f in schema.fields
                          if type(f.dataType) in declared)
        df = read_table(spark, data_dir, name)
        # JDBC drivers bind timestamps as java.sql.Timestamp; the session zone (UTC in
        # build_session) turns the wall clock into that value and back on reading.
        df = df.select(*[F.col(f.name).cast("timestamp") if isinstance(f.dataType, TimestampNTZType)
                         else F.col(f.name) for f in schema.fields])
        writer = df.write.format("jdbc").mode("overwrite") \
            .option("url", url).option("dbtable", name).option("createTableColumnTypes", types)
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.save()


def write_history(history: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a history log partitioned by edit month (``edit_month=yyyy-MM``).

    Readers get the partition column back through partition discovery, and
    every time filter of the jobs then skips the months outside its range.
    Rows are clustered by month before writing so each task writes few files; Spark
    splits months that are too large for one task.
    """
    from pyspark.sql import functions as F

    month = F.date_format(F.col("edit_ts"), "yyyy-MM")
    (history.withColumn("edit_month", month).hint("rebalance", F.col("edit_month"))
     .write.mode(mode).partitionBy("edit_month").parquet(path))

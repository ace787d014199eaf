"""CSV files: reading with a declared schema and writing with flattened structs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """UTF-8 CSV with a header row, quoted commas and CRLF line ends, typed by ``schema``.

    Reading by schema (never inference) keeps the types stable; fields that do not
    parse become null instead of failing the job.
    """
    return (spark.read.schema(schema).option("header", True).option("multiLine", False)
            .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(path))


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by one column per field (``pair`` -> ``pair_old``, ``pair_new``)."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StructType):
            cols += [F.col(f"`{field.name}`.`{sub.name}`").alias(f"{field.name}{sep}{sub.name}")
                     for sub in field.dataType.fields]
        else:
            cols.append(F.col(f"`{field.name}`"))
    return df.select(*cols)


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as CSV with a header; structs are flattened first."""
    flatten_structs(df).write.mode(mode).option("header", True).csv(path)

"""From crawled documents to packed training sequences, one written table per stage.

Every stage but the last returns the columns of its input. Stages work on the rows as
they are: null and empty texts pass through, and extra columns are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from funnelspark.llm import packing, repeated_passages, secrets, similar_texts, toxicity
from funnelspark.session import scratch_path


def _with_rest(docs: DataFrame) -> DataFrame:
    """Key and text beside all other columns as one value, so that no column name can clash.

    The text itself is not in that value: it would pass through Python twice.
    """
    rest = [c for c in docs.columns if c != "text"]
    return docs.select(F.struct(F.struct(*rest).alias("columns"), F.col("text").isNull().alias("no_text")).alias("rest"),
                       "doc_id", "text")


def _as_documents(rows: DataFrame, columns: list[str], text: str = "text", changed: bool = False) -> DataFrame:
    """The columns of the documents again; a changed text brings its own length."""
    value = F.when(~F.col("rest.no_text"), F.col(text))
    new = {"text": value} | ({"n_chars": F.length(value).cast("long")} if changed else {})
    return rows.select(*((new[c] if c in new else F.col("rest.columns")[c]).alias(c) for c in columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the decision threshold."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~toxicity.held_out(F.col("doc_id")))
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(_with_rest(docs), model, ["rest", "text"])
    return _as_documents(scored.where(F.col("score") < toxicity.DECISION), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the least doc_id, of each group of near-duplicates.

    Documents are told apart by doc_id and text, so a doc_id may be null (it then comes last)
    or stand for several texts. Of equal documents one stays; those without words all stay.
    """
    rows = _with_rest(docs).withColumn("id", F.xxhash64("doc_id", "text"))
    groups = similar_texts.near_duplicates(rows.select("id", "text"), "id", ngram=5, percent=80)
    ids = rows.groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    repeated = (F.col("copies") > 1) & (F.col("n_shingles") > 0)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "id", repeated.alias("repeated"))
    path = scratch_path(spark, "first-of-groups")
    (groups.join(ids, "id").groupBy("component_id").agg(F.min(order).alias("first"))
     .select("first.id", "first.repeated").write.parquet(path))
    first = spark.read.parquet(path)
    single = rows.join(first.where("not repeated"), "id", "left_semi")
    repeated = rows.join(first.where("repeated"), "id", "left_semi").dropDuplicates(["id"])
    return _as_documents(single.unionAll(repeated), docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document, or part, already has."""
    cut = repeated_passages.remove_repeats(_with_rest(docs), carry="rest", as_text=True)
    return _as_documents(cut, docs.columns, "kept", changed=True)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with credentials replaced by a mark."""
    return _as_documents(secrets.redact_secrets(_with_rest(docs), ["rest"]), docs.columns, "clean", changed=True)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of equal length, filled with lexically similar documents."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

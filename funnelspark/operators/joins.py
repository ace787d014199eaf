"""Join helpers: the deal/owner enrichment and deal-set filters.

Broadcast policy. Tables whose size the parameters fix (report windows,
stage grids, the funnel) are broadcast with an explicit hint. Dimensions that
grow with the data (deals, partner ids) and the user table are joined without
hints: Spark broadcasts a side only when its size is known to be small
(``spark.sql.autoBroadcastJoinThreshold`` against the scan statistics at plan
time, and again against the measured shuffle size under adaptive execution)
and otherwise joins by shuffle. A deal that an integration floods with edits would
then meet its rows in one task, so :func:`spread_join` deals frequent keys over many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def owned_deals(deals: DataFrame, users: DataFrame, deal_type: str | None = "New Business",
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Deals of one type joined to their owner; deals without a known owner drop.

    Returns ``opportunity_id, owner_id, owner_name, stage_name, created_ts``
    plus any ``extra`` deal columns.
    """
    if deal_type is not None:
        deals = deals.filter(F.col("type") == F.lit(deal_type))
    owners = users.select(F.col("user_id"), F.col("name").alias("owner_name"))
    cols = ["opportunity_id", "owner_id", "stage_name", "created_ts", *extra]
    return (deals.select(*dict.fromkeys(cols))
            .join(owners, F.col("owner_id") == F.col("user_id"), "inner")
            .drop("user_id"))


def exclude_deals(df: DataFrame, ids: DataFrame, key: str = "opportunity_id") -> DataFrame:
    """Rows whose deal is not in ``ids`` (an anti join; null keys stay)."""
    return df.join(ids.select(key).distinct(), key, "left_anti")


def cohort_events(df: DataFrame, cohort: DataFrame, key: str = "opportunity_id") -> DataFrame:
    """Rows whose deal is in ``cohort`` (a semi join)."""
    return df.join(cohort.select(key), key, "left_semi")


FREQUENT_SHARE = 0.001      # share of all rows from which on a key counts as frequent


def frequent_keys(rows: DataFrame, key: str, share: float = FREQUENT_SHARE) -> DataFrame:
    """Every key that holds more than ``share`` of all rows, and few others: at most ``2 / share`` keys.

    One mergeable frequent-items sketch of fixed size counts the whole table, so
    keys are neither shuffled nor collected.
    """
    most = int(2 / share)
    found = rows.agg(F.expr(f"approx_top_k({key}, {most}, {10 * most})").alias("_top"), F.count(F.lit(1)).alias("_all"))
    return (found.select(F.explode("_top").alias("_top"), "_all").where(F.col("_top.count") > share / 2 * F.col("_all"))
            .select(F.col("_top.item").alias(key)))


def spread_join(left: DataFrame, right: DataFrame, key: str, spread_by: str, frequent: DataFrame,
                pieces: int = 64) -> DataFrame:
    """Inner join of a table with skewed keys to one with few rows per key.

    Rows of a ``frequent`` key are dealt over ``pieces`` by the hash of ``spread_by``, and the
    right rows of such a key are repeated for each piece. All other keys join as usual.
    ``frequent`` is broadcast and must be bounded, as :func:`frequent_keys` is; it only
    decides where rows are joined, never whether.
    """
    marked = F.broadcast(frequent.select(key, F.lit(True).alias("_frequent")))
    piece = F.when(F.col("_frequent"), F.pmod(F.xxhash64(spread_by), F.lit(pieces)).cast("int")).otherwise(F.lit(0))
    every = F.when(F.col("_frequent"), F.sequence(F.lit(0), F.lit(pieces - 1))).otherwise(F.array(F.lit(0)))
    left = left.join(marked, key, "left").withColumn("_piece", piece).drop("_frequent")
    right = right.join(marked, key, "left").withColumn("_piece", F.explode(every)).drop("_frequent")
    return left.join(right, [key, "_piece"]).drop("_piece")

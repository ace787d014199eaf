"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from funnelspark.session import scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach, as (node, component), for nodes on an edge.

    ``edges`` has two columns of equal integer type; direction, repeated edges and loops
    don't matter. In every round each node joins the neighbour that comes first in a fresh
    random order, or stays if it comes first itself, so long chains also shrink by a
    constant factor. Rounds are written to the shared scratch folder, which cuts the lineage.
    """
    spark, folder = edges.sparkSession, scratch_path(edges.sparkSession, "components")
    first, second = edges.columns[:2]

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def joined(a, b):
        return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")

    left = saved(edges.select(*joined(F.col(first), F.col(second))).where("a < b").distinct(), "edges-0")
    moves = []
    while not left.isEmpty():
        turn = len(moves)
        both = left.unionAll(left.select("b", "a"))

        def rank(column, turn=turn):
            return F.struct(F.xxhash64(column, F.lit(turn)).alias("order"), F.col(column).alias("node"))

        best = both.groupBy("a").agg(F.min(rank("b")).alias("other")).select(
            F.col("a").alias("node"), F.least(rank("a"), F.col("other"))["node"].alias("root"))
        moves.append(saved(best, f"moves-{turn}"))
        a, b = (moves[-1].select(F.col("node").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab")
        left = saved(left.join(a, "a").join(b, "b").select(*joined(F.col("a_root"), F.col("b_root")))
                     .where("a < b").distinct(), f"edges-{turn + 1}")
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves[0]
    for move in moves[1:]:
        after = move.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(after, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    found = saved(found, "roots")
    smallest = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(smallest, "root").select("node", "component")

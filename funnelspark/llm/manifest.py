"""Merkle manifests: one digest that stands for a dataset, and a proof for each of its rows.

The rows of a group are leaves in the order of their keys; every run of 16 nodes becomes a node
above them until one is left, and the groups' nodes then form a tree of their own.

Every node is labelled with the interval of leaf ranks that it covers, and intervals of one tree
are either nested or apart. So a node finds the one above it by a join on (tree, level bucket) in which
one interval contains the other, and its siblings are what is left of the upper interval without
its own. Nodes of one upper node number 16 at most: however large a group is, no task gets all of it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from funnelspark.session import scratch_path

RUN = 16                    # nodes that one node above them stands for
PARTITION_BITS = 33         # Spark's increasing ids hold the partition above these bits


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of values with their lengths in bytes, so that no two rows are written alike."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _ranked(leaves: DataFrame, folder: str) -> DataFrame:
    """Add ``lo``, a leaf's place in its tree from 0, and ``total``, the number of leaves in the tree.

    Rows are sorted by ranges, and only one count for each partition and tree is summed up across them.
    """
    part = F.shiftright("place", PARTITION_BITS)
    placed = _saved(leaves.repartitionByRange("tree", "key", "digest").sortWithinPartitions("tree", "key", "digest")
                    .withColumn("place", F.monotonically_increasing_id()), f"{folder}/placed")
    counts = placed.groupBy("tree", part.alias("part")).agg(F.min("place").alias("first"), F.count("*").alias("here"))
    before = "sum(here) over (partition by tree order by part) - here"
    starts = counts.selectExpr("tree as _tree", "part as _part", f"{before} - first as shift",
                               "sum(here) over (partition by tree) as total")
    return (placed.join(starts, (F.col("tree") == F.col("_tree")) & (part == F.col("_part")))
            .withColumn("lo", F.col("place") + F.col("shift")).drop("_tree", "_part", "place", "shift"))


def _level(nodes: DataFrame, level: int) -> DataFrame:
    """The nodes above ``nodes``: each has the interval [lo, hi) and those below it in order."""
    above = nodes.groupBy("tree", "total", F.floor(F.col("lo") / RUN ** level).alias("bucket")).agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", "leaf"))).alias("below"))
    joined = F.sha2(F.array_join("below.digest", ""), 256)
    alone = F.lit(level == 1) & (F.col("total") == 1)
    return above.select("tree", "total", F.col("below")[0]["lo"].alias("lo"), F.element_at("below", -1)["hi"].alias("hi"),
                        F.when(alone, F.col("below")[0]["digest"]).otherwise(joined).alias("digest"),
                        F.lit(None).cast(nodes.schema["leaf"].dataType).alias("leaf"), "below")


def _tree(leaves: DataFrame, folder: str) -> list[DataFrame]:
    """All levels above the leaves (tree, key, digest, leaf), the lowest first.

    A tree has nodes up to the level where one node covers it all.
    """
    nodes = _ranked(leaves, folder).select("tree", "total", "lo", (F.col("lo") + 1).alias("hi"), "digest", "leaf")
    levels = [_saved(_level(nodes, 1), f"{folder}/level-1")]
    largest = levels[0].agg(F.max("total")).first()[0] or 0
    while largest > RUN ** len(levels):
        level = len(levels) + 1
        nodes = levels[-1].where(F.col("total") > RUN ** (level - 1)).drop("below")
        levels.append(_saved(_level(nodes, level), f"{folder}/level-{level}"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    """The nodes that cover a whole tree."""
    return reduce(DataFrame.unionAll, [nodes.where("lo = 0 and hi = total").select("tree", "digest") for nodes in levels])


def _proofs(levels: list[DataFrame], above: DataFrame, folder: str) -> DataFrame:
    """Every leaf with ``proof``, the siblings left and right of it and of each node above it, the lowest first.

    ``above`` holds, for each tree, the columns that all its leaves carry, with the ``proof`` of its root.
    """
    carried = [c for c in above.columns if c != "tree"]
    found = None
    for level in range(len(levels), 0, -1):
        whole = levels[level - 1].where("lo = 0 and hi = total").join(above, "tree")
        if found is not None:
            # level-bucketed containment: a node meets the one above it, which knows its own proof
            below = levels[level - 1].where("lo > 0 or hi < total").withColumn("bucket", F.floor(F.col("lo") / RUN ** (level + 1)))
            upper = found.select(F.col("tree").alias("_tree"), F.col("lo").alias("_lo"), F.col("hi").alias("_hi"),
                                 F.floor(F.col("lo") / RUN ** (level + 1)).alias("_bucket"), F.col("below").alias("_run"), *carried)
            inside = below.join(upper, (F.col("tree") == F.col("_tree")) & (F.col("bucket") == F.col("_bucket"))
                                & (F.col("lo") >= F.col("_lo")) & (F.col("hi") <= F.col("_hi")))
            inside = inside.withColumn("proof", F.concat(F.array(_siblings("_run", F.col("lo"), F.col("hi"))), "proof"))
            whole = whole.unionByName(inside.select(*whole.columns))
        found = whole if level == 1 else _saved(whole, f"{folder}/proofs-{level}")
    leaves = found.select("total", "below", *carried, F.explode("below").alias("node"))
    own = F.array(_siblings("below", F.col("node.lo"), F.col("node.hi")))
    return leaves.select("node.leaf", F.col("node.digest").alias("digest"), *(c for c in carried if c != "proof"),
                         F.when(F.col("total") == 1, F.col("proof")).otherwise(F.concat(own, "proof")).alias("proof"))


def _siblings(run: str, lo: Column, hi: Column) -> Column:
    """What is left of a run of nodes without the interval [lo, hi): the digests before and after it."""
    def joined(keep):
        return F.array_join(F.transform(F.filter(run, keep), lambda node: node["digest"]), "")
    return F.struct(joined(lambda node: node["hi"] <= lo).alias("before"), joined(lambda node: node["lo"] >= hi).alias("after"))


def merkle_manifest(rows: DataFrame, key: str, group: str, digest: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Add to each row's key, ``carry`` columns and leaf digest its place in the manifest.

    Returns ``carried`` (a struct of the key and the carried columns), ``leaf``, ``subroot`` (its
    group's root), ``root`` and ``proof``, an array of the digests (``before``, ``after``) beside
    it on every level. Leaves are in the order of their keys, null first, and of their digests where
    keys are equal; groups are in bytewise order, a null group first. Equal rows are leaves of
    their own. Without rows the result is empty.
    """
    folder = scratch_path(rows.sparkSession, "manifest")
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = _saved(rows.select(tree.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest"),
                                F.struct(key, *carry).alias("leaf")), f"{folder}/leaves")
    levels = _tree(leaves, f"{folder}/groups")
    subroots = _roots(levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), "digest",
                                     F.struct(F.col("tree").alias("group")).alias("leaf"))
    top = _tree(subroots, f"{folder}/root")
    whole = _roots(top).select("tree", F.col("digest").alias("root"),
                               F.array().cast("array<struct<before:string,after:string>>").alias("proof"))
    above = _proofs(top, whole, f"{folder}/root").select(
        F.col("leaf.group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof")
    found = _proofs(levels, _saved(above, f"{folder}/subroots"), f"{folder}/groups")
    return found.select(F.col("leaf").alias("carried"), F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the digests beside it."""
    return F.aggregate(proof, leaf, lambda node, beside: F.sha2(F.concat(beside["before"], node, beside["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in the manifest, checked after a fifth of the texts were changed.

    Changed texts, those of keys whose CRC-32 is a multiple of 5, lose their capital letters A-Z.
    Their proofs must fail unless they had none.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    changed = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    fields = ("doc_id", "source", "lang", "n_chars")
    rows = docs.select("doc_id", "source", row_digest(*fields, "text").alias("leaf"),
                       F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*fields, changed)).alias("changed"))
    found = merkle_manifest(rows, "doc_id", "source", "leaf", carry=("changed",))
    folded = folded_root(F.coalesce("carried.changed", "leaf"), F.col("proof"))
    return found.select("carried.doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

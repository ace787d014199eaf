"""Near-duplicate embeddings: exact cosine links between vectors of equal label, tile by tile.

Vectors are turned to principal axes, so the first few dimensions carry most of a
product. Each label's vectors are ordered along the first axis and cut into tiles; only
tiles close enough on that axis are compared. A comparison adds dimensions block by
block and drops a pair once what it has, plus the product of the remaining norms,
cannot reach the threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from funnelspark.llm.components import connected_components
from funnelspark.session import scratch_path

THRESHOLD = 0.98
TILE_ROWS = 2_048
SAMPLE_VECTORS = 10_000         # vectors that the principal axes are fitted on; any axes give the same links
FIRST_DIMENSIONS = 8
ROUNDING = 1e-9                 # slack of the bounds, so that rounding never drops a link


def principal_axes(vectors: np.ndarray) -> np.ndarray:
    """Orthonormal columns, the direction of greatest spread first."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.linalg.eigh(np.cov(unit.T, bias=True))[1][:, ::-1] if len(unit) > 1 else np.eye(vectors.shape[1])


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose product is at least ``threshold``."""
    done = min(FIRST_DIMENSIONS, a.shape[1])
    rest_a, rest_b = (np.sqrt(np.maximum(0, np.cumsum(x[:, ::-1] ** 2, axis=1)[:, ::-1])) for x in (a, b))
    product = a[:, :done] @ b[:, :done].T
    if done == a.shape[1]:
        return np.nonzero(product >= threshold)
    i, j = np.nonzero(product + np.outer(rest_a[:, done], rest_b[:, done]) >= threshold - ROUNDING)
    total = product[i, j]
    while done < a.shape[1]:
        until = min(2 * done, a.shape[1])
        for start in range(0, len(i), 1 << 18):             # bounds the memory of the gathered rows
            part = slice(start, start + (1 << 18))
            total[part] += np.einsum("ij,ij->i", a[i[part], done:until], b[j[part], done:until])
        bound = total + (rest_a[i, until] * rest_b[j, until] + ROUNDING if until < a.shape[1] else 0)
        keep = bound >= threshold
        i, j, total, done = i[keep], j[keep], total[keep], until
    return i, j


def smallest_reachable(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """Smallest node that each of ``size`` nodes reaches over the edges i-j."""
    label = np.arange(size)
    if not len(i):
        return label
    source, target = np.concatenate([i, j]), np.concatenate([j, i])
    order = np.argsort(source, kind="stable")
    source, target = source[order], target[order]
    first = np.flatnonzero(np.append(True, source[1:] != source[:-1]))
    while True:
        new = label.copy()
        new[source[first]] = np.minimum(new[source[first]], np.minimum.reduceat(label[target], first))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _tiles(vectors: DataFrame, axes: np.ndarray) -> DataFrame:
    """Binary blocks of unit vectors of one label, ordered along the first axis."""
    schema = "label int, dims int, low double, high double, ids binary, copies binary, vectors binary"
    names = [part.split()[0] for part in schema.split(", ")]

    def turn(batches):
        for batch in batches:
            rows = batch.column("embedding")
            flat, sizes = rows.flatten().to_numpy(), np.diff(rows.offsets.to_numpy())
            starts, out, lead = np.concatenate([[0], np.cumsum(sizes)]), [None] * len(sizes), np.zeros(len(sizes))
            for dims in np.unique(sizes):
                at = np.flatnonzero(sizes == dims)
                x = flat[starts[at][:, None] + np.arange(dims)]
                x = x / np.abs(x).max(axis=1, keepdims=True)        # keeps squares within range
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                x = x @ axes if dims == len(axes) else x
                lead[at] = x[:, 0]
                for k, row in zip(at, x):
                    out[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), batch.column("copies"), pa.array(sizes, pa.int32()),
                 pa.array(lead), pa.array(out, pa.binary())], names=["vec_id", "label", "copies", "dims", "lead", "vector"])

    def cut(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            while held is not None and held.num_rows >= TILE_ROWS:
                tile, held = first_tile(held)
                yield tile
        while held is not None and held.num_rows:
            tile, held = first_tile(held)
            yield tile

    def first_tile(rows):
        label, dims = rows.column("label").to_numpy(), rows.column("dims").to_numpy()
        other = np.flatnonzero((label != label[0]) | (dims != dims[0]))
        size = min(TILE_ROWS, rows.num_rows, other[0] if len(other) else TILE_ROWS)
        part, lead = rows.slice(0, size), rows.column("lead").to_numpy()[:size]
        blocks = [part.column(c).to_numpy().tobytes() for c in ("vec_id", "copies")]
        values = [label[0], dims[0], lead[0], lead[-1], *blocks, b"".join(part.column("vector").to_pylist())]
        types = [pa.int32(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 3]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names=names), rows.slice(size)

    turned = vectors.mapInArrow(turn, "vec_id long, label int, copies long, dims int, lead double, vector binary")
    ordered = turned.repartitionByRange("label", "dims", "lead", "vec_id").sortWithinPartitions("label", "dims", "lead", "vec_id")
    return ordered.mapInArrow(cut, schema)


def _compare(batches, threshold: float):
    """Per pair of tiles and vector with links in it: their number and the least vector reached."""
    for batch in batches:
        for row in batch.to_pylist():
            same = row["tile"] == row["other_tile"]
            sides = []
            for prefix in ("", "other_"):
                ids, copies = (np.frombuffer(row[prefix + c], np.int64) for c in ("ids", "copies"))
                sides.append((ids, copies, np.frombuffer(row[prefix + "vectors"], float).reshape(len(ids), -1)))
            (ids_a, copies_a, a), (ids_b, copies_b, b) = sides
            i, j = linked_pairs(a, b, threshold)
            if same:
                i, j = i[i != j], j[i != j]
            ids, shift = (ids_a, 0) if same else (np.concatenate([ids_a, ids_b]), len(ids_a))
            links = np.bincount(i, copies_b[j], len(ids))
            if not same:
                links += np.bincount(j + shift, copies_a[i], len(ids))
            order = np.argsort(ids)                          # so that the least node is the least id
            place = np.empty(len(ids), int)
            place[order] = np.arange(len(ids))
            least = ids[order][smallest_reachable(place[i], place[j + shift], len(ids))[place]]
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(least[some])],
                                             names=["vec_id", "links", "least"])


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Cosine links between all vectors (vec_id, embedding, label) of equal label.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the least vec_id reachable by links) and ``kept`` (whether that is
    the vector itself). Vectors with a null label, or that are null, empty, zero or hold a
    null or non-finite number, and vectors of different lengths, link with nothing. Equal
    vectors are compared once and counted as often as they occur.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "vectors")
    numbers = F.col("embedding").cast("array<double>")
    odd = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~odd & F.exists(numbers, lambda x: x != 0)
    keyed = vectors.select("vec_id", F.col("label").cast("int").alias("label"), numbers.alias("embedding"),
                           F.coalesce(usable, F.lit(False)).alias("usable")).withColumns(
        {"key": F.xxhash64("label", "embedding"), "key_2": F.xxhash64("embedding", "label", F.lit(1))})
    distinct = keyed.where("usable").groupBy("key", "key_2").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema(distinct.schema).parquet(f"{folder}/distinct")
    firsts = keyed.join(distinct, (keyed.vec_id == distinct.first_id) & (keyed.key == distinct.key), "inner").select(
        "vec_id", "label", "embedding", "copies").dropDuplicates(["vec_id"])
    sample = [r[0] for r in firsts.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("embedding").collect()]
    dims = max(map(len, sample), default=1)
    axes = principal_axes(np.array([v for v in sample if len(v) == dims] or [[1.0]]))

    tiles = _tiles(firsts, axes).withColumn("tile", F.monotonically_increasing_id())
    tiles.write.parquet(f"{folder}/tiles")
    tiles = spark.read.schema(tiles.schema).parquet(f"{folder}/tiles")
    other = tiles.select(*(F.col(c).alias(f"other_{c}") for c in tiles.columns))
    reach = float(np.sqrt(2 - 2 * threshold)) + ROUNDING     # unit vectors with a link differ by no more on any axis
    pairs = tiles.join(other, (F.col("label") == F.col("other_label")) & (F.col("dims") == F.col("other_dims"))
                       & (F.col("tile") <= F.col("other_tile")) & (F.col("other_low") <= F.col("high") + reach)
                       & (F.col("low") <= F.col("other_high") + reach))
    used = ["tile", "ids", "copies", "vectors"]
    pairs = pairs.select(*used, *(f"other_{c}" for c in used)).repartition(F.col("tile"), F.col("other_tile"))
    links = pairs.mapInArrow(lambda batches: _compare(batches, threshold), "vec_id long, links long, least long")
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema(links.schema).parquet(f"{folder}/links")

    groups = connected_components(links.select("vec_id", "least")).withColumnRenamed("node", "first_id")
    counts = links.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    found = distinct.join(counts, "first_id", "left").join(groups, "first_id", "left")
    own = keyed.select("vec_id", F.when(F.col("usable"), F.col("key")).alias("key"), "key_2")
    component = F.coalesce("component", "first_id", "vec_id")
    return own.join(found, ["key", "key_2"], "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (component == F.col("vec_id")).alias("kept"))


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components over the whole embeddings table."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))

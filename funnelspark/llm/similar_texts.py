"""Near-duplicate texts: exact Jaccard links between sets of word n-grams.

The join works in metric spaces. Unrelated texts all lie at distance 1 from each other,
so a pivot text tells nothing about them; regions are therefore opened by pivot subsets of
the n-grams first. The n-gram hashes are cut into more ranges than two linked sets can
differ in, so linked sets agree in some range, and sets that agree in one form a region.
Inside a region a pivot set is compared with all others. By the triangle inequality only
sets near the border of its ball can still link with the rest, which is joined in the same
way. This happens twice: on counts per part of the hash space, which bound the distance
from below, and, in the regions that remain, on the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from funnelspark.llm.components import connected_components
from funnelspark.llm.large_regions import split_regions
from funnelspark.llm.texts import map_texts, release_memory, worker_memory
from funnelspark.session import scratch_path

NGRAM = 4
PERCENT = 85                    # least intersection, in percent of the union
PREFIX_BELOW = 100              # smaller sets meet in their first hashes, larger ones in ranges
SKETCH = 64                     # parts of the hash space that are counted
SETS_PER_TASK = 10_000          # larger regions are first joined and cut by pivots across tasks
REMEMBERED_WORDS = 200_000


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        import xxhash

        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def ngram_sets(texts: list, words: dict, size: int = NGRAM) -> list[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of every text; a shorter text is one n-gram, none without words."""
    found = [(t or "").encode().lower().split() for t in texts]      # bytes: only A-Z change, only ASCII space splits
    flat = np.fromiter((words[w] for ws in found for w in ws), np.uint64, sum(map(len, found)))
    rolled = np.zeros(max(0, len(flat) - size + 1), np.uint64)
    for i in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + flat[i:i + len(rolled)]
    rolled, sets, at = mix(rolled), [], 0
    for ws in found:
        if len(ws) >= size:
            sets.append(np.unique(rolled[at:at + len(ws) - size + 1]))
        else:
            short = np.uint64(len(ws))
            for value in flat[at:at + len(ws)]:
                short = mix(np.array([short]) * np.uint64(3) + value)[0]
            sets.append(np.array([short] if ws else [], np.uint64))
        at += len(ws)
    return sets


def _ranges(smallest: int, percent: int) -> tuple[np.ndarray, int, np.uint64]:
    """Starts of hash ranges for pairs whose smaller set has at least ``smallest`` n-grams.

    Pairs of one size class differ in at most ``most`` n-grams, so of ``most + spare + 1``
    ranges more than ``spare`` agree, and unless more than ``spare`` are empty one of those has n-grams.
    """
    most = (smallest * 100 // percent) * (100 - percent) // percent
    empty = (most + 1) * math.exp(-smallest / (most + 1))
    spare = math.ceil(empty + 5 * math.sqrt(empty) + 2)
    count = most + spare + 1
    starts = np.array([(i << 64) // count for i in range(count)], np.uint64)
    return starts, spare, np.uint64(smallest)


def region_keys(ngrams: np.ndarray, percent: int, known: dict) -> np.ndarray:
    """Keys of the regions that a set belongs to: two linked sets share at least one.

    ``known`` keeps the hash ranges of each size class between calls.
    """
    size, keys = len(ngrams), []
    if size * percent < PREFIX_BELOW * 100:
        keys.append(ngrams[:size - -(-size * percent // 100) + 1])
    if size >= PREFIX_BELOW:
        classes, start = [PREFIX_BELOW], PREFIX_BELOW
        while (start := start * 100 // percent + 1) <= size:
            classes.append(start)
        for smallest in classes[-2:]:                        # its own class, and as the larger set of the class below
            if smallest not in known:
                known[smallest] = _ranges(smallest, percent)
            starts, spare, salt = known[smallest]
            first = np.searchsorted(ngrams, starts)
            full = np.flatnonzero(np.diff(np.append(first, size)))
            sums = np.add.reduceat(ngrams, first[full])
            keys.append(mix(sums ^ mix((full.astype(np.uint64) << np.uint64(32)) + salt)))
            if len(starts) - len(full) > spare:
                keys.append(mix(np.array([salt])))
    return np.concatenate(keys) if size else np.zeros(0, np.uint64)


def join_region(size: int, distance: Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]],
                reach: float) -> np.ndarray:
    """The first member that each member of a region is connected with, without comparing all pairs.

    ``distance(pivot, others)`` returns distances and whether each of the others links with
    the pivot; linked members are never more than ``reach`` apart. The pivot's ball is one
    component through it, so of the ball only members within reach of the rest stay, and
    nothing is left to do once all that stay are connected.
    """
    label, active = np.arange(size), np.arange(size)
    while len(active) > 1 and (label[active] != label[active[0]]).any():
        pivot, others = int(active[0]), active[1:]
        away, linked = distance(pivot, others)
        if linked.any():
            joined = np.unique(label[np.append(others[linked], pivot)])
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
            if linked.all():
                break
            linked = linked & (away < away[~linked].min() - reach)
        active = others[~linked]
    return label


def _whole_regions(batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows of complete regions with the first row of each; the rows come ordered by region."""
    held = []

    def block():
        rows = pa.concat_batches(held)
        values = rows.column("region").to_numpy()
        return rows, np.flatnonzero(np.append(True, values[1:] != values[:-1]))

    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column("region").to_numpy()
        last = int(np.searchsorted(values, values[-1]))
        if held and (last or held[-1].column("region")[0].as_py() != values[0]):
            held.append(batch.slice(0, last))
            yield block()
            held = []
        elif last:
            held = [batch.slice(0, last)]
            yield block()
            held = []
        held.append(batch.slice(last))
    if held:
        yield block()


def _shared_regions(batches):
    """Of rows ordered by key and set, those whose key occurs with two sets or more, each once."""
    left = np.zeros((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([left, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))] if rows.shape[1] else rows
        last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
        yield _several(rows[:, :last])
        left = rows[:, last:]
    yield _several(left)
    release_memory()


def _several(rows: np.ndarray) -> pa.RecordBatch:
    same = np.concatenate([[False], rows[0, 1:] == rows[0, :-1], [False]]) if rows.shape[1] else np.zeros(1, bool)
    rows = rows[:, same[1:] | same[:-1]]
    return pa.RecordBatch.from_arrays([pa.array(r) for r in rows], names=["region", "set_id"])


def _edges(ids: np.ndarray, label: np.ndarray) -> pa.RecordBatch:
    """An edge from the first member of each component to each other one."""
    others = np.flatnonzero(label != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[label[others]]), pa.array(ids[others])], names=["a", "b"])


def _sketch_links(batches, percent: int):
    """Connects sets of a region whose counts don't rule a link out.

    The first set of every region is compared with the others for all regions at once; most
    are settled by that.
    """
    for rows, first in _whole_regions(batches):
        ids, sizes = rows.column("set_id").to_numpy(), rows.column("n_ngrams").to_numpy()
        counts = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH).astype(np.int16)

        def compare(a, b, sizes=sizes, counts=counts):
            away = np.abs(counts[a] - counts[b]).sum(1)
            small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            return away, (away * (100 + percent) <= (small + large) * (100 - percent)) & (small * 100 >= large * percent)

        ends = np.append(first[1:], len(ids))
        label = np.repeat(first, ends - first)
        settled = np.logical_and.reduceat(compare(label, np.arange(len(ids)))[1], first)
        for start, end in zip(first[~settled].tolist(), ends[~settled].tolist()):
            reach = 2 * sizes[start:end].max() * (100 - percent) / (100 + percent)
            label[start:end] = start + join_region(
                end - start, lambda pivot, others, at=start: compare(at + pivot, at + others), reach)
        yield _edges(ids, label)
    release_memory()


def jaccard(pivot: np.ndarray, flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray, percent: int):
    """Distances from one sorted set to others that lie one after the other, and which of them link with it."""
    at = np.minimum(np.searchsorted(pivot, flat), len(pivot) - 1)
    shared = np.add.reduceat((pivot[at] == flat).astype(np.int64), starts)
    union = len(pivot) + sizes - shared
    return 1 - shared / union, shared * 100 >= union * percent


def _set_links(batches, percent: int):
    """Connects linked sets of each region."""
    for rows, first in _whole_regions(batches):
        ids, all_sets = rows.column("set_id").to_numpy(), rows.column("ngrams")
        label = np.arange(len(ids))
        for start, end in zip(first.tolist(), [*first[1:].tolist(), len(ids)]):
            sets = [np.frombuffer(s, np.uint64) for s in all_sets.slice(start, end - start).to_pylist()]

            def distance(pivot, others, sets=sets):
                sizes = np.array([len(sets[i]) for i in others])
                starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
                return jaccard(sets[pivot], np.concatenate([sets[i] for i in others]), starts, sizes, percent)

            label[start:end] = start + join_region(end - start, distance, 1 - percent / 100 + 1e-9)
        yield _edges(ids, label)
    release_memory()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", ngram: int = NGRAM,
                    percent: int = PERCENT, sets_per_task: int = SETS_PER_TASK) -> DataFrame:
    """Groups of texts connected by links, as (``key``, ``n_shingles``, ``component_id``).

    Two texts link when their sets of lower-cased (A-Z) word n-grams share at least
    ``percent`` percent of their union. ``component_id`` is the least key reachable by links,
    itself included. A text with fewer words than ``ngram`` has one n-gram, all its words; a
    null text or one without words has none and links with nothing. ``key`` must be an
    integer; repeated texts are compared once. Other columns are ignored.
    """
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "texts")

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def prepare():
        import xxhash

        words, ranges = worker_memory("word hashes", WordHashes), {}

        def describe(texts):
            if len(words) > REMEMBERED_WORDS:
                words.clear()
            sets = ngram_sets(texts, words, ngram)
            ids = [xxhash.xxh3_64_intdigest(s.tobytes()) for s in sets]
            return {"n_ngrams": [len(s) for s in sets], "set_id": np.array(ids, np.uint64).view(np.int64),
                    "sketch": [np.minimum(np.bincount(s & np.uint64(SKETCH - 1), minlength=SKETCH), 255).astype(np.uint8).tobytes()
                               for s in sets], "regions": [region_keys(s, percent, ranges).view(np.int64) for s in sets]}
        return describe

    def prepare_sets():
        words = worker_memory("word hashes", WordHashes)
        return lambda texts: {"ngrams": [s.tobytes() for s in ngram_sets(texts, words, ngram)]}

    described = save(map_texts(docs, [key], text, StructType([
        StructField("n_ngrams", LongType()), StructField("set_id", LongType()), StructField("sketch", BinaryType()),
        StructField("regions", ArrayType(LongType()))]), prepare), "described")
    members = (described.select(F.explode("regions").alias("region"), "set_id").repartition("region")
               .sortWithinPartitions("region", "set_id").mapInArrow(_shared_regions, "region long, set_id long"))
    sketches = described.select("set_id", "n_ngrams", "sketch").dropDuplicates(["set_id"])
    candidates = (members.join(sketches, "set_id").repartition("region").sortWithinPartitions("region", "set_id")
                  .mapInArrow(lambda batches: _sketch_links(batches, percent), "a long, b long").distinct())
    regions = connected_components(candidates).select(F.col("node").alias("set_id"), F.col("component").alias("region"))

    one_each = described.groupBy("set_id").agg(F.min(key).alias(key)).join(regions, "set_id")
    texts = docs.select(key, F.col(text).alias("_text")).join(one_each, key)    # texts are smaller than their sets
    sets = map_texts(texts, ["region", "set_id"], "_text", StructType([StructField("ngrams", BinaryType())]), prepare_sets)
    sets = save(sets.dropDuplicates(["set_id"]), "sets")
    sets, links = split_regions(sets, percent, sets_per_task, save)
    found = (sets.repartition("region").sortWithinPartitions("region", "set_id")
             .mapInArrow(lambda batches: _set_links(batches, percent), "a long, b long"))
    if links is not None:
        found = found.unionAll(links)
    groups = connected_components(found).select(F.col("node").alias("set_id"), F.col("component").alias("group"))

    thin = described.select(key, "n_ngrams", "set_id")
    grouped = thin.join(groups, "set_id", "left").withColumn("group", F.coalesce("group", "set_id"))
    least = grouped.where("n_ngrams > 0").groupBy("group").agg(F.min(key).alias("component_id"))
    return grouped.join(least, "group", "left").select(key, F.col("n_ngrams").alias("n_shingles"), F.when(
        F.col("n_ngrams") > 0, F.col("component_id")).otherwise(F.col(key)).alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))

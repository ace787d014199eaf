"""Regions of similar sets that are too large for one task.

Long texts that only quote the same passages can end up in one region. They go first: a set whose
n-grams mostly occur in no other set links with nothing. Every round then picks pivot sets in each such region and compares them with all its sets, spread
over tasks. That settles the pivots, and shows which sets are connected through them. Then

* a region whose remaining sets are all connected is done: this ends large groups of near copies,
  where later pivots come from outside the largest connected part only;
* a region that falls apart is cut into the Voronoi cells of its pivots, and one cell for sets far
  from all of them. A set also joins the cells whose border is within reach of a link, so by the
  triangle inequality linked sets still meet in a cell;
* any other region stays, and is compared with twice as many pivots in the next round.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from funnelspark.llm.components import connected_components
from funnelspark.llm.texts import release_memory

PIVOTS = 64                     # of the first round; also one bit each in a table of n-grams
BYTES_PER_SET = 4_096           # a region of larger sets counts as one of more sets

COMPARED = "region long, set_id long, `group` long, ngrams binary, cells array<long>, root long"


class Pivots:
    """Pivot sets of one region, ready to be compared with one set after another."""

    def __init__(self, percent: int):
        self.percent, self.ids, self.groups, self.sets, self.tables = percent, [], [], [], []

    def add(self, set_id: int, group: int, ngrams: np.ndarray) -> None:
        self.ids.append(set_id)
        self.groups.append(group)
        self.sets.append(ngrams.copy())

    def _prepare(self) -> None:
        """Per block of pivots, their distinct n-grams, each with a bit for every pivot that has it."""
        self.sizes = np.array([len(s) for s in self.sets])
        self.ids, self.groups = np.array(self.ids, np.int64), np.array(self.groups, np.int64)
        for at in range(0, len(self.sets), PIVOTS):
            block = self.sets[at:at + PIVOTS]
            flat = np.concatenate(block)
            bits = np.repeat(np.uint64(1) << np.arange(len(block), dtype=np.uint64), [len(s) for s in block])
            order = np.argsort(flat)
            flat, bits = flat[order], bits[order]
            first = np.flatnonzero(np.append(True, flat[1:] != flat[:-1]))
            self.tables.append((flat[first], np.bitwise_or.reduceat(bits, first), len(block)))
        self.sets = []

    def compare(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distance of a set to every pivot, and which pivots it links with."""
        if not self.tables:
            self._prepare()
        shared = []
        for known, bits, count in self.tables:
            at = np.minimum(np.searchsorted(known, ngrams), len(known) - 1)
            found = bits[at[known[at] == ngrams]]
            shared.append(np.unpackbits(found.astype("<u8").view(np.uint8), bitorder="little")
                          .reshape(-1, 64)[:, :count].sum(0, dtype=np.int64))
        shared = np.concatenate(shared)
        union = len(ngrams) + self.sizes - shared
        return 1 - shared / union, shared * 100 >= union * self.percent

    def cells(self, away: np.ndarray) -> list[int | None]:
        """Voronoi cells for a set at these distances; the cell None is for sets far from all pivots."""
        slack = 2 * (1 - self.percent / 100) + 1e-8
        away = away[:PIVOTS]
        near = self.ids[:PIVOTS][(away <= away.min() + slack) & (away < 1)].tolist()
        return near + [None] if away.min() > 1 - slack else near


def _compare_with_pivots(batches, percent: int):
    """Compare sets with the pivots that come before them in the same region and part.

    Yields the sets that are no pivots with their Voronoi cells, and in rows of their own, without a
    set, pairs of groups that a link connects.
    """
    place, pivots = None, None
    for batch in batches:
        regions, parts, is_set, ids, groups = (
            batch.column(c).to_pylist() for c in ("region", "part", "is_set", "set_id", "group"))
        ngrams, stay, cells, pairs = batch.column("ngrams"), [], [], set()
        for i, here in enumerate(zip(regions, parts)):
            if here != place:
                place, pivots = here, Pivots(percent)
            own = np.frombuffer(ngrams[i].as_buffer(), np.uint64)
            if not is_set[i]:
                pivots.add(ids[i], groups[i], own)
                continue
            away, linked = pivots.compare(own)
            joined = np.unique(np.append(pivots.groups[linked], groups[i])).tolist()
            pairs.update((joined[0], other) for other in joined[1:])
            if ids[i] not in pivots.ids:
                stay.append(i)
                cells.append(pivots.cells(away))
        pairs = list(pairs)
        sets = batch.take(pa.array(stay, pa.int64()))
        for columns in (
                [*(sets.column(c) for c in ("region", "set_id", "group", "ngrams")),
                 pa.array(cells, pa.list_(pa.int64())), pa.nulls(len(stay), pa.int64())],
                [pa.nulls(len(pairs), pa.int64()), pa.nulls(len(pairs), pa.int64()), pa.array([a for a, _ in pairs], pa.int64()),
                 pa.nulls(len(pairs), pa.binary()), pa.nulls(len(pairs), pa.list_(pa.int64())),
                 pa.array([b for _, b in pairs], pa.int64())]):
            yield pa.RecordBatch.from_arrays(columns, names=["region", "set_id", "group", "ngrams", "cells", "root"])
    release_memory()


def _first_half(batches):
    """The n-grams in the lower half of the hash space, one row each."""
    for batch in batches:
        ids, ngrams = batch.column("set_id").to_numpy(), batch.column("ngrams")
        for i, set_id in enumerate(ids):
            own = np.frombuffer(ngrams[i].as_buffer(), np.uint64)
            own = own[:np.searchsorted(own, np.uint64(1 << 63))].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.full(len(own), set_id))], names=["ngram", "set_id"])


def without_loners(sets: DataFrame, percent: int) -> DataFrame:
    """Leave out sets that can't link: too many of their n-grams occur in no other set.

    Of two linked sets each shares at least ``percent`` percent of its own n-grams. Half of the
    hash space is enough to tell, and costs half the shuffle.
    """
    ngrams = sets.select("set_id", "ngrams").mapInArrow(_first_half, "ngram long, set_id long")
    alone = (ngrams.groupBy("ngram").agg(F.count("*").alias("n"), F.min("set_id").alias("set_id")).where("n = 1")
             .groupBy("set_id").agg(F.count("*").alias("alone")))
    may_link = F.coalesce("alone", F.lit(0)) * 100 <= F.octet_length("ngrams") / 8 * (100 - percent)
    return sets.join(alone, "set_id", "left").where(may_link).select(*sets.columns)


def _sized(sets: DataFrame, most: int) -> DataFrame:
    """Per region its sets, their bytes, its largest connected group and whether it is too large for one task."""
    groups = sets.groupBy("region", "group").agg(F.count("*").alias("n"), F.sum(F.octet_length("ngrams")).alias("bytes"))
    return (groups.groupBy("region").agg(F.sum("n").alias("total"), F.sum("bytes").alias("bytes"), F.max("n").alias("most"),
                                         F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"))
            .where("groups > 1")
            .withColumn("large", (F.col("total") > most) | (F.col("bytes") > most * BYTES_PER_SET)))


def _with_pivots(sets: DataFrame, large: DataFrame, turn: int, most: int) -> DataFrame:
    """The sets of large regions dealt into parts, and copies of the region's pivots in each part."""
    apart = F.when(F.col("most") > 1, F.col("total") - F.col("most")).otherwise(F.col("total"))
    room = F.floor(F.lit(most * BYTES_PER_SET // 4) * F.col("total") / F.col("bytes"))
    wanted = F.greatest(F.lit(1), F.least(F.lit(min(PIVOTS << turn, most)), room))
    plan = large.select("region", F.when(F.col("most") > 1, F.col("main")).alias("main"), (wanted / apart).alias("share"),
                        F.ceil(F.col("total") / F.greatest(wanted, F.lit(most // 8))).cast("int").alias("parts"))
    known = sets.join(plan, "region")
    chance = F.pmod(F.xxhash64("set_id", F.lit(turn)), F.lit(1 << 30)) / F.lit(1 << 30)
    picked = (chance < F.col("share")) & ~F.col("group").eqNullSafe(F.col("main"))

    def rows(df, part, is_set):
        return df.select("region", part.alias("part"), F.lit(is_set).alias("is_set"), "set_id", "group", "ngrams")

    return rows(known.where(picked), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)), False).unionAll(
        rows(known, F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"), True))


def split_regions(sets: DataFrame, percent: int, most: int,
                  save: Callable[[DataFrame, str], DataFrame]) -> tuple[DataFrame, DataFrame | None]:
    """Bring all regions down to ``most`` sets, without losing a link.

    ``sets`` has the columns region, set_id and ngrams (sorted hashes). Returns the sets still to
    be joined within their regions, and the links found on the way as (a, b), None without any.
    """
    ready, links, turn = [], [], 0
    sets = sets.withColumn("group", F.col("set_id"))
    while True:
        sized = save(_sized(sets, most), f"sized-{len(ready)}")
        ready.append(sets.join(sized.where("not large"), "region", "left_semi").select("region", "set_id", "ngrams"))
        large = sized.where("large")
        if large.isEmpty():
            return reduce(DataFrame.unionAll, ready), reduce(DataFrame.unionAll, links) if links else None
        if len(ready) == 1:
            sets = save(without_loners(sets.join(large, "region", "left_semi"), percent), "may-link")
            continue
        dealt = _with_pivots(sets, large, turn, most).repartition("region", "part")
        compared = save(dealt.sortWithinPartitions("region", "part", "is_set", "set_id").mapInArrow(
            lambda batches: _compare_with_pivots(batches, percent), COMPARED), f"compared-{turn}")
        links.append(compared.where("root is not null").select(F.col("group").alias("a"), F.col("root").alias("b")))
        groups = connected_components(links[-1]).select(F.col("node").alias("group"), "component")

        left = compared.where("set_id is not null")
        cells = (left.select("region", F.explode("cells").alias("cell")).groupBy("region", "cell").agg(F.count("*").alias("n"))
                 .groupBy("region").agg(F.sum("n").alias("copies"), F.max("n").alias("largest")))
        apart = (cells.join(large, "region").where("2 * copies <= 3 * total and 2 * largest <= total")
                 .select("region", F.lit(True).alias("apart")))
        whole = F.array(F.lit(None).cast("long"))
        dealt = left.join(apart, "region", "left").withColumn(
            "cell", F.explode(F.when(F.col("apart"), F.col("cells")).otherwise(whole)))
        region = F.when(F.col("apart"), F.xxhash64("region", "cell", F.lit(turn))).otherwise(F.col("region"))
        sets = save(dealt.join(groups, "group", "left").select(
            region.alias("region"), "set_id", "ngrams", F.coalesce("component", "group").alias("group")), f"sets-{turn + 1}")
        turn += 1

"""Regions that don't fit one task: the same groups as from all pairs, in few rounds."""

import numpy as np
import pytest

from funnelspark.llm.large_regions import Pivots, split_regions, without_loners
from funnelspark.llm.similar_texts import _set_links
from funnelspark.session import scratch_path

PERCENT = 80


def edited_copies(pick, count, size=100, edits=12):
    """One made-up set and copies of it, each with a few members exchanged."""
    base = pick.integers(1, 1 << 62, size, dtype=np.uint64)
    sets = []
    for _ in range(count):
        own = base.copy()
        own[pick.choice(size, pick.integers(0, edits + 1), replace=False)] = pick.integers(1, 1 << 62, dtype=np.uint64)
        sets.append(np.unique(own))
    return sets


def components(ids, linked):
    left, label = set(ids), {}
    while left:
        first = min(left)
        reached, todo = {first}, [first]
        while todo:
            new = {n for n in linked[todo.pop()] if n not in reached}
            reached |= new
            todo += new
        label |= dict.fromkeys(reached, first)
        left -= reached
    return label


def groups_of_all_pairs(sets):
    links = {}
    for i, own in enumerate(sets):
        shared = np.array([len(np.intersect1d(own, other, assume_unique=True)) for other in sets])
        union = len(own) + np.array([len(s) for s in sets]) - shared
        links[i] = np.flatnonzero(shared * 100 >= union * PERCENT).tolist()
    return components(range(len(sets)), links)


@pytest.mark.parametrize("shape", ["one large group", "many small groups", "a group and strangers"])
def test_large_regions_keep_every_group(spark, shape):
    pick = np.random.default_rng(3)
    if shape == "one large group":
        sets = edited_copies(pick, 500)
    elif shape == "many small groups":
        sets = [s for _ in range(60) for s in edited_copies(pick, 7, edits=25)]
    else:
        sets = edited_copies(pick, 300, edits=30) + [s for _ in range(40) for s in edited_copies(pick, 1)]
    rows = [(1, i, bytearray(s.tobytes())) for i, s in enumerate(sets)] + [(2, i, bytearray(sets[i].tobytes())) for i in (3, 4)]
    folder, written = scratch_path(spark, "regions"), []

    def save(df, name):
        written.append(name)
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    left, links = split_regions(spark.createDataFrame(rows, "region long, set_id long, ngrams binary"), PERCENT, 64, save)
    links = links if links is not None else left.selectExpr("set_id as a", "set_id as b")
    assert left.groupBy("region").count().where("count > 64").isEmpty()
    found = left.repartition("region").sortWithinPartitions("region", "set_id").mapInArrow(
        lambda batches: _set_links(batches, PERCENT), "a long, b long").unionAll(links).collect()
    linked = {i: [] for i in range(len(sets))}
    for a, b in found:
        linked[a].append(b)
        linked[b].append(a)
    assert components(range(len(sets)), linked) == groups_of_all_pairs(sets)
    assert sum(name.startswith("compared") for name in written) <= 5


def test_only_sets_without_links_are_left_out(spark):
    pick = np.random.default_rng(6)
    near = edited_copies(pick, 5)
    quoting = [np.unique(np.append(one, near[0][:20])) for _ in range(30) for one in edited_copies(pick, 1)]
    rows = [(i, bytearray(s.tobytes())) for i, s in enumerate(near + quoting)]
    left = without_loners(spark.createDataFrame(rows, "set_id long, ngrams binary"), PERCENT)
    assert {r.set_id for r in left.collect()} == set(range(len(near)))


def test_pivots_give_exact_distances():
    pick = np.random.default_rng(4)
    sets, pivots = edited_copies(pick, 150, edits=40), Pivots(PERCENT)
    for i, one in enumerate(sets):
        pivots.add(i, i, one)
    for own in [*sets[:20], np.array([5], np.uint64)]:
        away, linked = pivots.compare(own)
        shared = [len(set(own.tolist()) & set(s.tolist())) for s in sets]
        union = [len(set(own.tolist()) | set(s.tolist())) for s in sets]
        assert np.allclose(away, 1 - np.array(shared) / union)
        assert linked.tolist() == [100 * s >= PERCENT * u for s, u in zip(shared, union)]

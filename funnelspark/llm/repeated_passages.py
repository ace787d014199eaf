"""Removing long passages that occur earlier in the corpus, byte by byte and exactly.

Like induced suffix sorting, this sorts only a sample of all suffixes and derives the
rest. Every window of the given length is represented by the place in it with the least
hash, its anchor; equal windows have equal anchors. Neighbouring windows with one anchor
form a run, so a document is described by few runs. Runs are sorted across the cluster
with their anchor's text as the key, by Spark's sort, which spills to disk. Where runs are
equal, all their windows are decided at once; only where runs with one anchor differ are
single windows compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from funnelspark.llm.texts import text_slices
from funnelspark.session import scratch_path

WINDOW = 100                    # bytes; from 96 to 128
ANCHOR = 32                     # bytes of text that an anchor stands for
BLOCK = 1 << 19                 # bytes hashed at once, so that the arrays stay in the processor's cache
PLACE_BITS = 24                 # of a hash that give way to the position; equal for all blocks, so that ties break alike
LONGEST = 1 << 23               # bytes; longer texts are hashed in overlapping parts, which only adds runs
LAST_KEY = (1 << 63) - 1        # stands for a null key while texts are compared
TEXT = ["doc", "text_id"]       # what tells texts apart and orders them: the key, then a hash for texts that share it


def _combine(left: np.ndarray, right: np.ndarray, level: int) -> np.ndarray:
    x = left * np.uint64(0x9E3779B97F4A7C15 + 2 * level) + right
    x ^= x >> np.uint64(29)
    return x * np.uint64(0xBF58476D1CE4E5B9)


def substring_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the 32 and the 64 bytes from every position, by doubling."""
    x, width, found = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0x94D049BB133111EB), 1, []
    while width < 64:
        x = _combine(x[:-width], x[width:], width) if len(x) > width else x[:0]
        width *= 2
        if width >= ANCHOR:
            found.append(x)
    return found[0], found[1]


def window_hashes(long: np.ndarray, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Hashes of texts of 64 to 192 bytes, each from three stretches of 64 that cover it."""
    rest = length - 64
    x = _combine(long[starts], long[starts + rest // 2], 1)
    return _combine(x, long[starts + rest] + np.uint64(1) * np.asarray(length).astype(np.uint64), 2)


def text_runs(data: np.ndarray, texts: np.ndarray, window: int = WINDOW):
    """Runs of windows with one anchor, as (anchor hash, run hash, first window, number of windows).

    ``texts`` holds the bounds of the texts that lie one after the other in ``data``; no
    window crosses them.
    """
    short, long = substring_hashes(data)
    count = len(data) - window + 1
    if count <= 0:
        return np.zeros((2, 0), np.uint64), np.zeros((2, 0), np.int64)
    bits = np.uint64(PLACE_BITS)
    least = short >> bits << bits | np.arange(len(short), dtype=np.uint64)
    width, span = 1, window - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[span - width:span - width + count])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside = np.zeros(count + 1, np.int8)
    first = texts[:-1]
    sizes = np.diff(texts)
    some = sizes >= window
    np.add.at(inside, first[some], 1)
    np.add.at(inside, first[some] + sizes[some] - window + 1, -1)
    inside = np.cumsum(inside[:-1]) > 0
    edge = np.ones(count, bool)
    edge[1:] = anchor[1:] != anchor[:-1]
    edge[first[some]] = True
    starts = np.flatnonzero(edge & inside)
    stops = np.append(np.flatnonzero(edge | ~inside), count)
    numbers = stops[np.searchsorted(stops, starts, side="right")] - starts
    runs = window_hashes(long, starts, numbers + window - 1)
    return np.stack([short[anchor[starts]], runs]), np.stack([starts, numbers])


def _describe(batches, window: int):
    for batch in batches:
        for part in text_slices(batch, 2, BLOCK):
            texts, rows, shifts = [], [], []
            for row, text in enumerate(part.column(2).to_pylist()):
                data = (text or "").encode()
                for shift in range(0, max(1, len(data) - window + 1), LONGEST):
                    texts.append(data[shift:shift + LONGEST + window - 1])
                    rows.append(row)
                    shifts.append(shift)
            blocks, size = [[]], 0
            for i, text in enumerate(texts):
                if size and size + len(text) > LONGEST + window:
                    blocks.append([])
                    size = 0
                blocks[-1].append(i)
                size += len(text)
            for block in filter(None, blocks):
                yield _runs_of([texts[i] for i in block], part.select([0, 1]).take(pa.array([rows[i] for i in block])),
                               np.array([shifts[i] for i in block]), window)


def _runs_of(texts: list[bytes], keys: pa.RecordBatch, shifts: np.ndarray, window: int) -> pa.RecordBatch:
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    hashes, places = text_runs(np.frombuffer(b"".join(texts), np.uint8), bounds, window)
    owner = np.searchsorted(bounds, places[0], side="right") - 1
    return pa.RecordBatch.from_arrays(
        [pa.array(h.view(np.int64)) for h in hashes]
        + [*keys.take(pa.array(owner)).columns, pa.array(places[0] - bounds[owner] + shifts[owner]), pa.array(places[1])],
        names=["anchor", "run", *TEXT, "start", "windows"])


def _decide(batches):
    """Of runs ordered by anchor, run, text and start: those to remove and those to look into.

    Only the first of equal runs can hold a first occurrence, so the others go whole. The
    first ones are looked into where their anchor has other runs, too.
    """
    left = np.zeros((6, 0), np.int64)
    for batch in batches:
        rows = np.concatenate([left, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        last = np.searchsorted(rows[0], rows[0, -1]) if rows.shape[1] else 0
        yield _split(rows[:, :last])
        left = rows[:, last:]
    yield _split(left)


def _split(rows: np.ndarray) -> pa.RecordBatch:
    if rows.shape[1]:
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(0))]        # equal texts of one key count once
        new_anchor = np.append(True, rows[0, 1:] != rows[0, :-1])
        first = new_anchor | np.append(True, rows[1, 1:] != rows[1, :-1])
        group = np.cumsum(new_anchor) - 1
        several = np.bincount(group, first)[group] > 1
        keep = ~first | several
        rows, first = rows[:, keep], first[keep]
    else:
        first = np.zeros(0, bool)
    return pa.RecordBatch.from_arrays([*map(pa.array, rows[[0, 2, 3, 4, 5]]), pa.array(~first)],
                                      names=["anchor", *TEXT, "start", "windows", "whole"])


def _contexts(batches, window: int):
    """The text of every run to look into, from documents with their list of runs."""
    for batch in batches:
        for part in text_slices(batch, 2, 1 << 22):
            columns = [[], [], [], [], [], []]
            for doc, text_id, text, runs in zip(*(c.to_pylist() for c in part.columns)):
                data = (text or "").encode()
                for run in runs:
                    values = (run["anchor"], doc, text_id, run["start"], run["windows"],
                              data[run["start"]:run["start"] + run["windows"] + window - 1])
                    for column, value in zip(columns, values):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 5 + [pa.binary()])],
                                             names=["anchor", *TEXT, "start", "windows", "text"])


def _later_windows(batches, window: int):
    """Stretches of windows that an earlier run with the same anchor holds, too.

    The runs come ordered by anchor, text and start. Windows seen are kept as hashes, for the
    current anchor only. Equal texts of one key give equal runs, which count once.
    """
    seen, current, before = np.zeros(0, np.uint64), None, None
    for batch in batches:
        for at in range(0, batch.num_rows, 20_000):
            part = batch.slice(at, 20_000)
            places = np.stack([part.column(c).to_numpy() for c in ("anchor", *TEXT, "start")])
            new = np.append(before is None or (places[:, 0] != before).any(), (places[:, 1:] != places[:, :-1]).any(0))
            before = places[:, -1]
            if not new.any():
                continue
            part, (anchors, docs, text_ids, starts) = part.filter(pa.array(new)), places[:, new]
            counts, texts = part.column("windows").to_numpy(), part.column("text").to_pylist()
            lengths = np.array([len(t) for t in texts])
            _, long = substring_hashes(np.frombuffer(b"".join(texts), np.uint8))
            row = np.repeat(np.arange(len(texts)), counts)
            within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            hashes = window_hashes(long, (np.cumsum(lengths) - lengths)[row] + within, window)
            hashes = _combine(hashes, anchors[row].view(np.uint64), 3)
            if anchors[0] != current:
                seen = seen[:0]
            order = np.argsort(hashes, kind="stable")
            later = np.zeros(len(row), bool)
            later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
            if len(seen) and len(hashes):
                later |= seen[np.minimum(np.searchsorted(seen, hashes), len(seen) - 1)] == hashes
            last = hashes[anchors[row] == anchors[-1]]
            seen = np.union1d(seen, last) if anchors[-1] == current else np.unique(last)
            current = anchors[-1]
            edge = np.flatnonzero(later & ~(np.append(False, later[:-1]) & np.append(False, row[1:] == row[:-1])))
            stop = np.flatnonzero(later & ~(np.append(later[1:], False) & np.append(row[1:] == row[:-1], False)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[row[edge]]), pa.array(text_ids[row[edge]]), pa.array(starts[row[edge]] + within[edge]),
                 pa.array(stop - edge + 1)], names=[*TEXT, "start", "windows"])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping or touching spans as one."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.append(True, starts[1:] > reach[:-1]) if len(starts) else np.zeros(0, bool)
    return starts[new], reach[np.append(new[1:], True)] if len(starts) else reach


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                   carry: str | None = None, as_text: bool = False) -> DataFrame:
    """Remove every byte covered by a string of ``window`` bytes that also starts earlier.

    Earlier means a smaller key, or a smaller start in the same text; strings are judged on
    the texts as they came and never cross them. One row per row of ``docs``: ``key``,
    ``n_bytes``, ``spans`` (start and end of each removed stretch, in bytes of UTF-8) and
    ``kept`` (the other bytes; ``as_text`` makes it a string without the remains of characters
    cut in two). ``key`` must be an integer; null comes last. A null text is empty. Texts that share a key are
    ordered by a hash; of rows with equal key and text, one comes first and the others repeat
    it. ``carry`` names a column to return, too.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "repeats")
    number = F.col(key).cast("long")
    columns = [F.coalesce(number, F.lit(LAST_KEY)).alias("doc"), F.xxhash64(text).alias("text_id"), F.col(text).alias("text")]
    source = docs.select(*columns)
    runs = source.mapInArrow(lambda batches: _describe(batches, window),
                             "anchor long, run long, doc long, text_id long, start long, windows long")
    decided = (runs.repartition("anchor").sortWithinPartitions("anchor", "run", *TEXT, "start")
               .mapInArrow(_decide, "anchor long, doc long, text_id long, start long, windows long, whole boolean"))
    decided.write.parquet(path)
    decided = spark.read.schema(decided.schema).parquet(path)

    open_runs = decided.where("not whole").groupBy(*TEXT).agg(
        F.collect_list(F.struct("anchor", "start", "windows")).alias("runs"))
    contexts = source.join(open_runs, TEXT).select(*TEXT, "text", "runs").mapInArrow(
        lambda batches: _contexts(batches, window), "anchor long, doc long, text_id long, start long, windows long, text binary")
    single = (contexts.repartition("anchor").sortWithinPartitions("anchor", *TEXT, "start")
              .mapInArrow(lambda batches: _later_windows(batches, window), "doc long, text_id long, start long, windows long"))
    repeats = decided.where("whole").select(*TEXT, "start", "windows").unionAll(single).groupBy(*TEXT).agg(
        F.collect_list("start").alias("starts"), F.collect_list("windows").alias("windows"))

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch, 1, 1 << 22):
                sizes, spans, kept = [], [], []
                for doc_text, starts, windows, copy in zip(*(c.to_pylist() for c in part.columns[1:5])):
                    data = (doc_text or "").encode()
                    if copy > 1 and len(data) >= window:
                        starts, windows = [0], [len(data) - window + 1]
                    starts = np.array(starts or [], np.int64)
                    first, last = merge_spans(starts, np.minimum(starts + np.array(windows or [], np.int64) + window - 1, len(data)))
                    edges = [0, *np.stack([first, last], 1).ravel().tolist(), len(data)]
                    sizes.append(len(data))
                    spans.append([{"start": a, "end": b} for a, b in zip(edges[1:-1:2], edges[2:-1:2])])
                    kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                left = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string()) if as_text else pa.array(kept, pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), left, *part.columns[5:]],
                    names=schema.names)

    carried = [F.col(carry)] if carry else []
    copy = F.row_number().over(Window.partitionBy(*TEXT).orderBy("doc")).alias("copy")
    whole = docs.select(*columns, number.alias("key"), *carried).select("*", copy).join(repeats, TEXT, "left")
    whole = whole.select("key", "text", "starts", "windows", "copy", *carried)
    span = StructType([StructField("start", LongType()), StructField("end", LongType())])
    schema = StructType([StructField(key, LongType()), StructField("n_bytes", LongType()), StructField("spans", ArrayType(span)),
                         StructField("kept", StringType() if as_text else BinaryType()), *whole.schema.fields[5:]])
    return whole.mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of what is left."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))

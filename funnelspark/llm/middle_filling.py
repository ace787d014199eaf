"""Fill-in-the-middle training texts: each text is cut in three and its middle moved to the end.

Cuts are counted in code points while texts stay UTF-8 bytes, as Arrow holds them. All code
point boundaries of a batch go into one learned rank index: straight segments predict the
byte offset of the n-th boundary within a fixed error, and what a prediction is off by is
stored in one byte, so that every cut is found exactly and without decoding a text.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from funnelspark.llm.texts import BYTES_PER_CALL, text_slices, without

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
PLAIN_PERCENT = 10          # texts left as they are
SUFFIX_FIRST_PERCENT = 20   # of the others, those that begin with their suffix
MAX_ERROR = 120             # bytes a prediction may be off by, so that residuals fit one signed byte
ADDED = StructType([StructField("n", LongType()), StructField("form", StringType()),
                    StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                    StructField("output", StringType())])


class RankIndex:
    """Finds the n-th of many ascending offsets from straight segments and stored residuals."""

    def __init__(self, offsets: np.ndarray, error: int = MAX_ERROR):
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            length, slope = self._segment(offsets, at, error)
            starts.append(at)
            slopes.append(slope)
            at += length
        self.starts, self.slopes = np.array(starts, np.int64), np.array(slopes)
        self.bases = offsets[self.starts]
        lengths = np.diff(np.append(self.starts, len(offsets)))
        steps = np.arange(len(offsets)) - np.repeat(self.starts, lengths)
        predicted = np.repeat(self.bases, lengths) + np.rint(np.repeat(self.slopes, lengths) * steps).astype(np.int64)
        self.residuals = (offsets - predicted).astype(np.int8)

    @staticmethod
    def _segment(offsets: np.ndarray, start: int, error: int) -> tuple[int, float]:
        """Length and slope of the longest segment from ``start`` that keeps within ``error``.

        The slopes that suit all offsets so far form an interval, which narrows with each one.
        """
        low, high, length, block = -np.inf, np.inf, 1, 256
        while start + length < len(offsets):
            rise = offsets[start + length:start + length + block] - offsets[start]
            steps = np.arange(length, length + len(rise))
            lows = np.maximum(np.maximum.accumulate((rise - error) / steps), low)
            highs = np.minimum(np.minimum.accumulate((rise + error) / steps), high)
            suited = int(np.searchsorted(lows > highs, True))
            if suited:
                low, high = lows[suited - 1], highs[suited - 1]
            length += suited
            if suited < len(rise):
                break
            block *= 4
        return length, (low + high) / 2 if length > 1 else 0.0

    def find(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, "right") - 1
        steps = self.slopes[segment] * (ranks - self.starts[segment])
        return self.bases[segment] + np.rint(steps).astype(np.int64) + self.residuals[ranks]


def _draws(keys: list[str | None], seed: int) -> np.ndarray:
    """Four numbers below 2**32 for each key, from a hash of the seed and the key."""
    digests = b"".join(hashlib.sha256(f"{seed}:{key or ''}".encode()).digest()[:16] for key in keys)
    return np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)


def _move_middles(keys: list[str | None], texts: pa.Array, seed: int) -> list[pa.Array]:
    """The columns of ``ADDED`` for texts without nulls."""
    texts = texts.cast(pa.large_string())
    _, ends, values = texts.buffers()
    limits = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = memoryview(values or b"")[limits[0]:limits[-1]]
    limits = limits - limits[0]
    boundaries = np.append(np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80), len(data))
    first = np.searchsorted(boundaries, limits)
    n, draws = np.diff(first), _draws(keys, seed)
    one, two = draws[:, 0] % (n + 1), draws[:, 1] % (n + 1)
    index = RankIndex(boundaries)
    left, right = (index.find(first[:-1] + cut(one, two)) for cut in (np.minimum, np.maximum))
    marked = np.zeros(len(texts), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
    plain = (n == 0) | marked | (draws[:, 2] % 100 >= 100 - PLAIN_PERCENT)
    form = np.where(plain, "plain", np.where(draws[:, 3] % 100 < SUFFIX_FIRST_PERCENT, "spm", "psm"))
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    parts = []
    for kind, start, a, b, end in zip(form, limits[:-1], left, right, limits[1:]):
        if kind == "plain":
            parts.append((data[start:end],))
        elif kind == "psm":
            parts.append((p, data[start:a], s, data[b:end], m, data[a:b]))
        else:
            parts.append((s, data[b:end], p, data[start:a], m, data[a:b]))
    sizes = np.cumsum([0, *(sum(map(len, part)) for part in parts)]).astype(np.int32)
    output = pa.StringArray.from_buffers(len(parts), pa.py_buffer(sizes),
                                         pa.py_buffer(b"".join(piece for part in parts for piece in part)))
    return [pa.array(n), pa.array(form.tolist(), pa.string()), pa.array(np.minimum(one, two), mask=plain),
            pa.array(np.abs(one - two), mask=plain), output]


def fill_in_middle(docs: DataFrame, keep: list[str], key: str = "doc_id", text: str = "text",
                   seed: int = SEED) -> DataFrame:
    """Add each text's training form to the columns ``keep`` of every row.

    Adds ``n`` (code points), ``form`` (plain, psm or spm), ``prefix_chars``, ``middle_chars``
    (null if plain) and ``output``. Cuts and form follow from the seed and the key, so equal keys
    are drawn alike and a repeated run gives the same texts; a null key counts as an empty one.
    A null text counts as empty. Empty texts, and those that hold one of the marks, stay plain.
    Columns of ``keep`` that are named like an added one give way to it.
    """
    keep = without(keep, ADDED)
    source = docs.select(*keep, F.col(key).cast("string").alias("_key"), F.col(text).alias("_text"))
    schema = StructType(source.schema.fields[:len(keep)] + ADDED.fields)

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, len(keep) + 1, BYTES_PER_CALL):
                texts = pc.fill_null(part.column(len(keep) + 1), "")
                added = _move_middles(part.column(len(keep)).to_pylist(), texts, seed)
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *added], names=schema.names)

    return source.mapInArrow(run, schema)


def original_text(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from."""
    suffix_first = form == "spm"
    head, tail = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)
    inner = F.when(suffix_first, PREFIX).otherwise(SUFFIX)
    first = F.substr(F.split_part(head, inner, F.lit(1)), F.lit(len(PREFIX) + 1))
    second = F.split_part(head, inner, F.lit(2))
    return F.when(form == "plain", output).when(suffix_first, F.concat(second, tail, first)).otherwise(
        F.concat(first, tail, second))


def document_middles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text and of the text restored from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return fill_in_middle(docs, ["doc_id"]).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(original_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))

"""Quality rules on repetition: how much of a text lies inside repeated n-grams and lines."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from funnelspark.llm.texts import map_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"

# Largest share of a text's word characters that may lie inside repeated n-grams
# of each length, and inside repeated lines (the thresholds published for MassiveText).
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

BASE_NGRAM = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread small integers over 64 bits (the splitmix64 finaliser)."""
    x = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def repeated_words(word_ids: np.ndarray, text_ids: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """For each window size, which words lie in a window that its text holds twice or more.

    The words of many texts come as one array; ``text_ids`` ascends. The hash of a
    window of n words follows from that of n - 1 words by one multiplication.
    """
    base, marks, n_words = np.uint64(0x9E3779B97F4A7C15 | 1), {}, len(word_ids)
    words, salt = _mix(word_ids), _mix(text_ids + (1 << 40))
    rolling = words.copy()
    for size in range(2, max(sizes) + 1):
        count = n_words - size + 1
        if count <= 0:
            break
        rolling = rolling[:count] * base + words[size - 1:]
        if size not in sizes:
            continue
        starts = np.flatnonzero(text_ids[:count] == text_ids[size - 1:])
        hashes = rolling[starts] ^ salt[starts]
        order = np.argsort(hashes)
        ordered = hashes[order]
        equal = ordered[1:] == ordered[:-1]
        twice = np.zeros(len(starts), bool)
        twice[order[1:][equal]] = True
        twice[order[:-1][equal]] = True
        edges = np.zeros(n_words + 1, np.int64)
        edges[starts[twice]] += 1
        edges[starts[twice] + size] -= 1
        marks[size] = np.cumsum(edges[:-1]) > 0
    return {size: marks.get(size, np.zeros(n_words, bool)) for size in sizes}


def repeated_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line: their number and their word characters."""
    lines = text.split("\n")
    if len(lines) == len(set(lines)):
        return 0, 0
    seen, number, chars = set(), 0, 0
    for line in lines:
        if line in seen:
            words = WORD.findall(line)
            number += bool(words)
            chars += sum(map(len, words))
        seen.add(line)
    return number, chars


def _measure(texts: list, sizes: list[int]) -> dict:
    texts = [t or "" for t in texts]
    words = [WORD.findall(t) for t in texts]
    counts = np.array([len(w) for w in words], np.int64)
    flat = [w for found in words for w in found]
    numbers = {w: i for i, w in enumerate(dict.fromkeys(flat))}
    word_ids = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat))
    lengths = np.fromiter(map(len, flat), np.int64, len(flat))
    text_ids = np.repeat(np.arange(len(texts)), counts)

    def per_text(values):
        return np.bincount(text_ids, weights=values, minlength=len(texts)).astype(np.int64)

    marks = repeated_words(word_ids, text_ids, sizes)
    chars = per_text(lengths)
    lines = [repeated_lines(t) for t in texts]
    known = np.maximum(chars, 1)
    out = {"n_words": counts, "word_chars": chars, "n_symbols": [sum(map(t.count, SYMBOLS)) for t in texts],
           "n_dup_lines": [n for n, _ in lines], "n_repeat_words": per_text(marks[BASE_NGRAM]),
           "line_share": np.array([c for _, c in lines], np.int64) / known}
    return out | {f"share_{n}": per_text(lengths * marks[n]) / known for n in sizes}


def repetition_quality(docs: DataFrame, key: str = "doc_id", text: str = "text",
                       ngram_limits: dict[int, float] = NGRAM_LIMITS, line_limit: float = LINE_LIMIT) -> DataFrame:
    """Measure repetition in every text and judge it.

    One row per row of ``docs``: the key, counts of words, word characters,
    symbols, repeated lines and words in repeated five-word windows, then the
    shares of word characters inside repeated lines (``line_share``) and n-grams
    (``share_N``), ``base_failed`` (too short or too many repeated words) and
    ``kept`` (not failed and every share within its limit).

    A null or empty text has no words: all counts are 0 and it fails. Repeated
    rows are judged each on its own; other columns of ``docs`` are ignored.
    """
    sizes = sorted({BASE_NGRAM, *ngram_limits})
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    shares = ["line_share", *(f"share_{n}" for n in sizes)]
    added = StructType([StructField(c, LongType()) for c in counts] + [StructField(c, DoubleType()) for c in shares])
    measured = map_texts(docs, [key], text, added, lambda: lambda texts: _measure(texts, sizes))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    fine = F.col("line_share") <= line_limit
    for size, limit in ngram_limits.items():
        fine = fine & (F.col(f"share_{size}") <= limit)
    return measured.select(key, *counts, failed.alias("base_failed"), (~failed & fine).alias("kept"), *shares)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    return repetition_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))

"""Toxicity scores from compression: a text is suspect where a toxic dictionary shortens it more.

Two Zstandard dictionaries are trained on labelled texts. Both end in the same
common words; before them, one holds passages that toxic texts share and ordinary
ones lack, the other what ordinary texts share with those. Every text is compressed window by window with
both, and the bytes that the toxic dictionary saves are calibrated to a probability.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from funnelspark.llm.texts import map_texts

WINDOW_BYTES = 192
GRAM_BYTES = 5              # also the shortest match that the compressor may use
COMMON_WORDS = 1_500
MAX_PASSAGES = 400
START_BYTES = 9             # longest word start, with the space before it
OPENING_BYTES = 4           # of a word start, what ordinary words don't share
STARTS_SIZE = 800           # bytes of word starts in the toxic dictionary
SAMPLE_PER_CLASS = 4_000    # labelled texts read for training, of each label
DECISION = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Dictionaries and calibration. ``weights`` is empty when one class had no example."""
    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...]
    prior: float


def _grams(text: bytes) -> np.ndarray:
    codes = np.frombuffer(text, np.uint8).astype(np.uint64)
    count = len(codes) - GRAM_BYTES + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    packed = np.zeros(count, np.uint64)
    for i in range(GRAM_BYTES):
        packed = packed << np.uint64(8) | codes[i:i + count]
    return np.unique(packed)


def distinctive_grams(toxic: list[bytes], ordinary: list[bytes]) -> dict[bytes, float]:
    """Byte n-grams far more common among toxic texts, with the weight of the evidence."""
    grams, toxic_counts = np.unique(np.concatenate([_grams(t) for t in toxic]), return_counts=True)
    others, other_counts = np.unique(np.concatenate([_grams(t) for t in ordinary]), return_counts=True)
    at = np.minimum(np.searchsorted(others, grams), max(len(others) - 1, 0))
    found = np.where(others[at] == grams, other_counts[at], 0) if len(others) else np.zeros(len(grams))
    ratio = (toxic_counts / len(toxic)) / ((found + 0.5) / len(ordinary))
    strong = (toxic_counts >= max(3, 0.01 * len(toxic))) & (ratio > 20)
    return {int(g).to_bytes(GRAM_BYTES, "big"): c * np.log(r)
            for g, c, r in zip(grams[strong], toxic_counts[strong], ratio[strong])}


def toxic_passages(toxic: list[bytes], grams: dict[bytes, float]) -> list[bytes]:
    """Runs of distinctive n-grams inside words, each n-gram once, strongest words first."""
    words = Counter(w for t in toxic for w in set(t.split()))

    def inside(word):
        return [word[i:i + GRAM_BYTES] for i in range(len(word) - GRAM_BYTES + 1)]

    weighed = [(sum(grams.get(g, 0.0) for g in inside(b" " + w + b" ")), w)
               for w, n in words.items() if 500 * n > len(toxic)]
    covered, passages = set(), []
    for weight, word in sorted(weighed, key=lambda x: (-x[0], x[1])):
        if weight <= 0 or len(passages) >= MAX_PASSAGES:
            break
        padded, run = b" " + word + b" ", b""
        for i, gram in enumerate(inside(padded)):
            if gram in grams and (run or gram not in covered):
                run = run + gram[-1:] if run else gram
                covered.add(gram)
            elif run:
                passages.append(run)
                run = b""
        if run:
            passages.append(run)
    return passages


def shared_starts(toxic: list[bytes], ordinary: list[bytes], covered: bytes) -> list[bytes]:
    """Word starts far more common among toxic texts, strongest first, less those in ``covered``.

    They find the words of one stem, each of which is rare, in languages with few examples.
    """
    def starts(text):
        return {word[:n] for w in set(text.split()) for word in (b" " + w + b" ",)
                for n in range(GRAM_BYTES, min(START_BYTES, len(word)) + 1)}

    found = Counter(s for t in toxic for s in starts(t))
    found = {s: n for s, n in found.items() if n >= max(3, 0.015 * len(toxic))}
    others = Counter(s for t in ordinary for s in starts(t) if s in found)
    ratio = {s: (n / len(toxic)) / ((others[s] + 0.5) / len(ordinary)) for s, n in found.items()}
    strong = sorted((-n * np.log(ratio[s]), s) for s, n in found.items() if ratio[s] > 10)
    chosen, size = [], 0
    for _, start in strong:
        if size < STARTS_SIZE and start not in covered:
            chosen.append(start)
            covered += b"\0" + start
            size += len(start)
    return chosen


def _compressor(dictionary: bytes):
    import zstandard

    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        window_log=17, chain_log=15, hash_log=15, search_log=6, min_match=GRAM_BYTES, target_length=64,
        strategy=zstandard.STRATEGY_BTOPT)
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress


def _features(texts: list[bytes], toxic_dictionary: bytes, ordinary_dictionary: bytes) -> np.ndarray:
    """Per text, from the bytes saved in its windows: constant, greatest, mean and summed savings."""
    toxic, ordinary = _compressor(toxic_dictionary), _compressor(ordinary_dictionary)
    out = np.zeros((len(texts), 4))
    out[:, 0] = 1
    for i, text in enumerate(texts):
        if text:
            windows = [text[j:j + WINDOW_BYTES] for j in range(0, len(text), WINDOW_BYTES)]
            saved = np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], float)
            out[i, 1:] = saved.max(), saved.mean(), np.log1p(np.maximum(saved, 0).sum())
    return out


def _logistic(features: np.ndarray, targets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps."""
    beta, ridge = np.zeros(features.shape[1]), np.diag([1e-6] + [1e-2] * (features.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        gradient = features.T @ (weights * (p - targets)) + ridge @ beta
        hessian = (features * (weights * p * (1 - p))[:, None]).T @ features + ridge
        step = np.linalg.solve(hessian, gradient)
        beta -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return beta


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary, alike but for the passages that only toxic texts share."""
    passages = toxic_passages(toxic, distinctive_grams(toxic, ordinary))
    starts = shared_starts(toxic, ordinary, b"".join(passages))
    # ordinary words of the same language end like these starts: that must not count as toxic
    endings = [b"\1" * OPENING_BYTES + start[OPENING_BYTES:] for start in starts]
    common = b" ".join(w for w, _ in reversed(
        Counter(w for t in ordinary for w in sorted(set(t.split()))).most_common(COMMON_WORDS)))
    size = sum(map(len, passages))
    return (common + b"".join(reversed(passages + starts)) + b" " * 8,
            common + b"".join(reversed(endings)) + b"\1" * size + b" " * 8)


def train_toxicity(texts: list[str], toxic: list[int], prior: float) -> ToxicityModel:
    """Train on labelled texts; each third is calibrated with dictionaries from the other two.

    ``prior`` is the share of toxic texts among all labelled ones, whatever the sample's own share.
    """
    data = [(t.encode(), y) for t, y in zip(texts, toxic) if t]
    data = [d for d in data if d[1]] + [d for d in data if not d[1]]        # every third has both kinds
    n_toxic = sum(bool(y) for _, y in data)
    if min(n_toxic, len(data) - n_toxic) < 3:
        return ToxicityModel(b"", b"", (), prior)
    features, targets = [], []
    for third in range(3):
        rest, held = [d for i, d in enumerate(data) if i % 3 != third], data[third::3]
        pair = train_dictionaries([t for t, y in rest if y], [t for t, y in rest if not y])
        features.append(_features([t for t, _ in held], *pair))
        targets += [float(y) for _, y in held]
    targets = np.array(targets)
    weights = np.where(targets == 1, prior / targets.mean(), (1 - prior) / (1 - targets.mean()))
    beta = _logistic(np.concatenate(features), targets, weights)
    return ToxicityModel(*train_dictionaries(*([t for t, y in data if bool(y) == kind] for kind in (True, False))),
                         tuple(beta.tolist()), prior)


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``per_class`` labelled texts of each label, picked by a hash of their key.

    Rows of ``labels`` with a null key or label are ignored.
    """
    known = labels.select(key, F.col(label).cast("int").alias("_label")).dropna()
    counts = {r["_label"]: r["count"] for r in known.groupBy("_label").count().collect()}
    picked = [known.where(F.col("_label") == y).orderBy(F.xxhash64(key), key).limit(per_class) for y in (0, 1)]
    sample = F.broadcast(picked[0].unionAll(picked[1]))
    rows = docs.select(key, text).join(sample, key).select(F.xxhash64(key).alias("_order"), key, text, "_label").collect()
    rows.sort(key=lambda r: (r[0], r[1], r[2] or ""))
    total = counts.get(0, 0) + counts.get(1, 0)
    return train_toxicity([r[2] for r in rows], [r[3] for r in rows], counts.get(1, 0) / total if total else 0.0)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, the probability of being toxic) to the columns ``keep`` of every row.

    Every window of a text counts, whatever its length. A null or empty text has no
    evidence and gets the score of a text without savings.
    """
    added = StructType([StructField("score", DoubleType())])

    def prepare():
        def score(texts):
            if not model.weights:
                return {"score": np.full(len(texts), model.prior)}
            found = _features([(t or "").encode() for t in texts], model.toxic_dictionary, model.ordinary_dictionary)
            return {"score": 1 / (1 + np.exp(-np.clip(found @ np.array(model.weights), -30, 30)))}
        return score

    return map_texts(docs, keep, text, added, prepare)


def held_out(key: Column) -> Column:
    """The quarter of all keys whose labels are never learned from."""
    return F.crc32(key.cast("string")) % 4 == 2


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document, from labels outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, fit_toxicity(docs, labels), ["doc_id"])
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"))

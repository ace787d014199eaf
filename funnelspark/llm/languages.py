"""Language identification by compression: a text is in the language whose dictionary shortens it most.

Each language has a Zstandard raw-content dictionary, made of pieces of texts known to be in it.
Every text is compressed window by window with all of them, and the total sizes are compared.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from funnelspark.llm.texts import map_texts
from funnelspark.llm.toxicity import held_out

PIECES = 240                # pieces of different texts in a dictionary, at most
PIECE_CHARS = 500
WINDOW_BYTES = 2048
MIN_MARGIN = 0.02           # least lead in size over the second language of an accepted prediction
SHARPNESS = 40              # how fast the score rises with that lead
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Dictionary content by language, the most common language first."""
    dictionaries: dict[str, bytes]


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", pieces: int = PIECES,
                  piece_chars: int = PIECE_CHARS) -> LanguageModel:
    """Dictionaries from at most ``pieces`` texts of each language, picked by a hash of the text.

    Rows with a null text or language are ignored. What reaches the driver is bounded by the number
    of languages times ``pieces`` times ``piece_chars``. Equally common languages are in order of name.
    """
    known = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                        F.xxhash64(text).alias("order")).where("lang is not null and text is not null")
    # one text for each of `pieces` hash ranges: the aggregation combines on the map side
    picked = known.groupBy("lang", F.pmod("order", F.lit(pieces)).alias("range")).agg(
        F.min("order").alias("order"), F.count("*").alias("texts")).collect()
    counts: dict[str, int] = {}
    for row in picked:
        counts[row["lang"]] = counts.get(row["lang"], 0) + row["texts"]
    chosen = docs.sparkSession.createDataFrame([(r["lang"], r["order"]) for r in picked], "lang string, order long")
    room = F.greatest(F.length("text") - piece_chars, F.lit(0)) + 1
    piece = F.substr("text", F.pmod(F.col("order"), room).cast("int") + 1, F.lit(piece_chars))
    rows = (known.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "order")
            .agg(F.min(piece).alias("piece")).collect())
    found: dict[str, list[str]] = {name: [] for name in sorted(counts, key=lambda name: (-counts[name], name))}
    for row in sorted(rows, key=lambda r: r["order"]):
        found[row["lang"]].append(row["piece"].lower())
    return LanguageModel({name: "\n".join(texts).encode() for name, texts in found.items()})


def _compressor(dictionary: bytes):
    import zstandard

    settings = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0,
        window_log=18, chain_log=16, hash_log=16, search_log=5, min_match=5, target_length=32,
        strategy=zstandard.STRATEGY_LAZY)
    if len(dictionary) < 8:             # too short to serve as a dictionary
        return zstandard.ZstdCompressor(compression_params=settings).compress
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    data.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=data, compression_params=settings).compress


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``accepted`` to the columns ``keep`` of every row.

    ``accepted`` is false where the best two languages are too close to tell apart; ``lang_pred`` is
    then still the better guess, and the more common language where both sizes are equal. A text that
    is null or has no letter, and every text if nothing was learned, is ``und`` with score 0.
    Columns of ``keep`` that are named like an added one give way to it.
    """
    added = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                        StructField("accepted", BooleanType())])
    names, dictionaries = list(model.dictionaries), list(model.dictionaries.values())

    def prepare():
        compressors = [_compressor(d) for d in dictionaries]

        def judge(value: str | None) -> tuple[str, float, bool]:
            if not names or not any(map(str.isalpha, value or "")):
                return UNDETERMINED, 0.0, False
            data = value.lower().encode()
            windows = [data[i:i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)]
            sizes = np.array([sum(len(compress(w)) for w in windows) for compress in compressors])
            lead = np.sort(sizes / sizes.min()) - 1
            return (names[int(sizes.argmin())], float(1 / np.exp(-SHARPNESS * lead).sum()),
                    bool(len(names) == 1 or lead[1] >= MIN_MARGIN))

        def identify(texts):
            return dict(zip(added.names, zip(*map(judge, texts))))
        return identify

    return map_texts(docs, keep, text, added, prepare)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from those outside the held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = identify_languages(docs, model, ["doc_id"])
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "accepted")

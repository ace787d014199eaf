"""Packing documents into training sequences next to lexically similar ones.

Documents are spread evenly over shards. Each shard holds a BM25 inverted index of
its documents; a seed document opens a sequence, the index returns its best unused
neighbours, and these fill the window. What does not fit opens the next sequence.
"""

from __future__ import annotations

import gc
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from funnelspark.llm.texts import text_slices, worker_memory

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
WINDOW = 2_048
DOCS_PER_SHARD = 4_096
QUERY_TERMS = 16                # terms of the seed with the highest weight that other documents share
K1, B = 1.2, 0.75
CHUNK = re.compile(r"[^\x20\x09-\x0D]+")
# In text of code points below 256, what the tokenizer splits off before it merges: letters,
# single numbers, contractions and runs of other marks.
LETTERS, NUMBERS, SPACES = "a-zªµºß-öø-ÿ", "0-9²³¹¼-¾", r"\x09-\x0D\x20\x85\xA0"
PIECE = re.compile(f"[{LETTERS}]+|[{NUMBERS}]|'(?:s|t|re|ve|m|ll|d)|[^{LETTERS}{NUMBERS}{SPACES}]+")
REMEMBERED_PIECES = 1_000_000   # per Python worker; the memory starts anew beyond


class PieceIds(dict):
    """Token ids of text without white space, as little-endian unsigned 16-bit or 32-bit numbers.

    The tokenizer folds case, drops white space and never merges across the pieces it splits
    off first, so a document's ids are those of its pieces in order. Text with other
    characters is only split at white space and the tokenizer does the rest.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {i: spelled.pre_tokenize_str(chr(i))[0][0] for i in range(128, 256)}

    def __missing__(self, piece: str) -> bytes:
        if piece.isalpha() and max(piece) < "\u0100":       # one piece for certain: straight to the merges
            ids = [t.id for t in self.merge(piece.lower().translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        found = self[piece] = np.array(ids, self.dtype).tobytes()
        return found

    def pieces(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return CHUNK.findall(text)
        return PIECE.findall(text.lower()) if "<|" not in text else CHUNK.findall(text)   # may name a special token

    def ids(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        return b"".join(map(self.__getitem__, self.pieces(text)))


def tokenize_windows(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                     window: int = WINDOW) -> DataFrame:
    """Token ids of every whole text and the end mark, cut every ``window`` ids.

    One row per piece: ``key``, ``start`` (ids of the document before it), ``doc_tokens``,
    ``width`` (bytes per id) and ``ids``. A null text is empty, so it has the end mark only.
    """
    source = docs.select(key, text)
    schema = StructType([source.schema[0], StructField("start", LongType()), StructField("doc_tokens", LongType()),
                         StructField("width", LongType()), StructField("ids", BinaryType())])

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark already runs one task per core
        gc.freeze()                                         # the memory of pieces is large and has no cycles
        known = worker_memory(f"pieces of {tokenizer_file}", lambda: PieceIds(tokenizer_file))
        width = known.dtype.itemsize
        end = np.array([END_OF_DOCUMENT], known.dtype).tobytes()
        for batch in batches:
            for part in text_slices(batch, 1, 1 << 20):
                rows, starts, totals, ids = [], [], [], []
                for i, text in enumerate(part.column(1).to_pylist()):
                    data = known.ids(text or "") + end
                    for start in range(0, len(data), window * width):
                        rows.append(i)
                        starts.append(start // width)
                        totals.append(len(data) // width)
                        ids.append(data[start:start + window * width])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(starts, pa.int64()), pa.array(totals, pa.int64()),
                     pa.array([width] * len(rows), pa.int64()), pa.array(ids, pa.binary())], names=schema.names)

    return source.mapInArrow(run, schema)


class Bm25Index:
    """Inverted index of one shard: for every term, the documents that hold it and their weights."""

    def __init__(self, texts: list[np.ndarray]):
        lengths = np.array([len(t) for t in texts])
        owner = np.repeat(np.arange(len(texts)), lengths)
        keys, counts = np.unique(np.concatenate(texts).astype(np.int64) << 32 | owner, return_counts=True)
        self.docs, terms = (keys & 0xFFFFFFFF).astype(np.int32), keys >> 32
        self.terms, self.first, found = np.unique(terms, return_index=True, return_counts=True)
        self.first = np.append(self.first, len(keys))
        rarity = np.log1p((len(texts) - found + 0.5) / (found + 0.5))
        place = np.repeat(np.arange(len(self.terms)), found)
        norm = K1 * (1 - B + B * lengths[self.docs] / lengths.mean())
        self.weights = (rarity[place] * counts * (K1 + 1) / (counts + norm)).astype(np.float32)
        shared = np.flatnonzero(found[place] > 1)           # the seed's terms, by document
        order = shared[np.lexsort((-self.weights[shared], self.docs[shared]))]
        self.query_terms = place[order]
        self.query_first = np.searchsorted(self.docs[order], np.arange(len(texts) + 1))
        self.size = len(texts)

    def neighbours(self, seed: int, unused: np.ndarray, most: int) -> np.ndarray:
        """Unused documents that share terms with the seed, best first."""
        first, last = self.query_first[seed], self.query_first[seed + 1]
        spans = [slice(self.first[t], self.first[t + 1]) for t in self.query_terms[first:min(last, first + QUERY_TERMS)]]
        if not spans:
            return np.zeros(0, int)
        scores = np.bincount(np.concatenate([self.docs[s] for s in spans]),
                             np.concatenate([self.weights[s] for s in spans]), self.size) * unused
        if most < self.size:
            best = np.argpartition(-scores, most)[:most]
            best = best[np.argsort(-scores[best], kind="stable")]
        else:
            best = np.argsort(-scores, kind="stable")
        return best[scores[best] > 0]


def pack_shard(texts: list[np.ndarray], window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """Fill windows from seeds and their neighbours.

    Returns (text, start in it, length, sequence, offset) for every piece. All sequences
    but the last are full, and every id lies in exactly one piece.
    """
    index, unused = Bm25Index(texts), np.ones(len(texts), bool)
    taken = [0] * len(texts)
    mean = max(1, sum(map(len, texts)) // len(texts))
    pieces, sequence, room, following = [], 0, window, iter(range(len(texts)))

    def place(i: int) -> None:
        nonlocal room
        length = min(room, len(texts[i]) - taken[i])
        pieces.append((i, taken[i], length, sequence, window - room))
        taken[i] += length
        room -= length

    seed = next(following, None)
    while seed is not None:
        unused[seed] = False
        place(seed)
        cut = seed if taken[seed] < len(texts[seed]) else None
        if room:
            for i in index.neighbours(seed, unused, 4 + 2 * room // mean).tolist():
                unused[i] = False
                place(i)
                if not room:
                    cut = i if taken[i] < len(texts[i]) else None
                    break
        if not room:
            sequence, room = sequence + 1, window
        seed = cut if cut is not None else next((i for i in following if unused[i]), None)
    return pieces


def pack_documents(docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
                   window: int = WINDOW, docs_per_shard: int = DOCS_PER_SHARD) -> DataFrame:
    """Pack all documents into sequences of ``window`` ids.

    One row per piece: ``key``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (little-endian unsigned 32-bit). Pieces of whole windows form
    sequences of their own; the shorter ends are packed with their neighbours. Only the
    last sequence of a shard can be shorter than the window. Rows with equal keys are
    documents of their own. An empty table gives no rows.
    """
    pieces = tokenize_windows(docs, tokenizer_file, key, text, window)
    shards = max(1, -(-docs.count() // docs_per_shard))
    schema = StructType([pieces.schema[0], *(StructField(c, LongType()) for c in (
        "start", "length", "doc_tokens", "sequence_id", "offset")), StructField("ids", BinaryType())])

    def rows(keys, columns, ids):
        numbers = [pa.array(c, pa.int64()) for c in columns]
        return pa.RecordBatch.from_arrays([keys, *numbers, pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary())],
                                          names=schema.names)

    def run(batches):
        sequence, ends = TaskContext.get().partitionId() << 32, []
        for batch in batches:
            width = batch.column("width")[0].as_py() if batch.num_rows else 2
            full = pa.compute.equal(pa.compute.binary_length(batch.column("ids")), window * width)
            whole = batch.filter(full)
            for at in range(0, whole.num_rows, 512):
                part = whole.slice(at, 512)
                n = part.num_rows
                ids = [np.frombuffer(x, f"<u{width}") for x in part.column("ids").to_pylist()]
                yield rows(part.column(0), [part.column("start"), [window] * n, part.column("doc_tokens"),
                                            range(sequence, sequence + n), [0] * n], ids)
                sequence += n
            ends.append(batch.filter(pa.compute.invert(full)))
        ends = pa.Table.from_batches(ends) if ends else None
        if not ends:
            return
        ends = ends.sort_by([(ends.column_names[0], "ascending"), ("start", "ascending"), ("ids", "ascending")]).combine_chunks()
        texts = [np.frombuffer(x.as_py(), f"<u{width}") for x in ends.column("ids")]
        packed = pack_shard(texts, window)
        keys, starts, totals = ends.column(0).combine_chunks(), ends.column("start").to_numpy(), ends.column("doc_tokens").to_numpy()
        for at in range(0, len(packed), 1024):
            text_no, start, length, number, offset = map(np.array, zip(*packed[at:at + 1024]))
            yield rows(keys.take(pa.array(text_no)), [starts[text_no] + start, length, totals[text_no], sequence + number, offset],
                       [texts[i][s:s + n] for i, s, n in zip(text_no, start, length)])

    return pieces.repartition(shards, F.xxhash64(key, "start")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")

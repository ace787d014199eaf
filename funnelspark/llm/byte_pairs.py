"""Byte-level byte-pair encoding of whole texts, and decoding back to the same bytes.

Texts are split into pieces without a regular expression engine. Every character
becomes one of a few symbols, a symbol is a function from state to state, and
since composing functions is associative the state before every character comes
out of a blocked scan over arrays. A second table says where a state and a symbol
start a new piece. Each distinct piece is merged once and then remembered.
"""

from __future__ import annotations

import base64
import os
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from funnelspark.llm.texts import map_texts, worker_memory

RANK_FILE = "byte_bpe_50k.tiktoken"

LETTER, NUMBER, OTHER, SPACE = 0, 1, 2, 3          # classes of characters
# Symbols: the first three classes, then white space inside a run, a blank or another
# white space that ends a run before a visible character, an apostrophe that may start
# a contraction with one or two letters, and the gap between two texts.
WHITE, BLANK_END, WHITE_END, QUOTE_1, QUOTE_2, GAP = 3, 4, 5, 6, 7, 8
# States: nothing open, an open run of letters, numbers, others or white space, an open
# blank that joins what follows, and one or two letters missing to a contraction.
NONE, LETTERS, NUMBERS, OTHERS, WHITES, JOIN, ONE_LEFT, TWO_LEFT = range(8)

REMEMBERED_PIECES = 1_000_000                      # per Python worker; the memory starts anew beyond


def character_runs() -> tuple[np.ndarray, np.ndarray]:
    """Classes of all code points as the tokenizer library's own patterns see them, run-length encoded."""
    import tiktoken

    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE)):
        finder = tiktoken.Encoding("class", pat_str=f"{pattern}+", special_tokens={},
                                   mergeable_ranks={bytes([i]): i for i in range(256)})
        found = bytes(finder.encode_ordinary(every)).decode()
        table[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    starts = np.concatenate([[0], np.flatnonzero(np.diff(table)) + 1])
    return table[starts], np.diff(np.append(starts, len(table)))


def _steps() -> tuple[np.ndarray, np.ndarray]:
    """For every state and symbol: the next state, and whether a piece starts before the character."""
    after = np.zeros((8, 9), np.uint8)
    fresh = np.ones((8, 9), bool)
    for symbol, opens in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (WHITE, WHITES),
                          (BLANK_END, JOIN), (WHITE_END, NONE), (QUOTE_1, ONE_LEFT), (QUOTE_2, TWO_LEFT), (GAP, NONE)):
        after[:, symbol] = opens
    for symbol, run in ((LETTER, LETTERS), (NUMBER, NUMBERS), (OTHER, OTHERS), (QUOTE_1, OTHERS), (QUOTE_2, OTHERS)):
        for state in (run, JOIN):
            after[state, symbol], fresh[state, symbol] = run, False
    fresh[WHITES, WHITE] = False
    after[ONE_LEFT, LETTER], fresh[ONE_LEFT, LETTER] = NONE, False
    after[TWO_LEFT, LETTER], fresh[TWO_LEFT, LETTER] = ONE_LEFT, False
    return after, fresh


def _closure(after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that sequences of symbols can amount to.

    Returns the function of each symbol, the function that two functions compose to,
    and each function as a table from state to state.
    """
    functions = list(dict.fromkeys(tuple(after[:, s]) for s in range(after.shape[1])))
    symbol_function = np.array([functions.index(tuple(after[:, s])) for s in range(after.shape[1])], np.uint16)
    numbers = {f: i for i, f in enumerate(functions)}
    for f in functions:                             # grows while it is read
        for g in functions[:after.shape[1]]:
            if (h := tuple(g[s] for s in f)) not in numbers:
                numbers[h] = len(functions)
                functions.append(h)
    table = np.array(functions, np.uint8)
    compose = np.array([[numbers[tuple(g[f])] for g in table] for f in table], np.uint16)
    return symbol_function, compose, table


class Splitter:
    """Finds where pieces start in a text made of several texts with one character between them."""

    def __init__(self, classes: np.ndarray, lengths: np.ndarray):
        self.classes = np.repeat(classes, lengths)
        self.after, self.fresh = _steps()
        self.of_symbol, self.compose, self.functions = _closure(self.after)

    def symbols(self, codes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        kinds = self.classes[codes]
        kinds[gaps] = GAP
        ahead = np.append(kinds[1:], GAP)
        out = kinds.copy()
        ends = (kinds == SPACE) & (ahead != SPACE) & (ahead != GAP)
        out[ends] = np.where(codes[ends] == 32, BLANK_END, WHITE_END)
        quotes = np.flatnonzero((codes == 39) & (kinds == OTHER))
        if len(quotes):
            padded = np.concatenate([codes, [0, 0]])
            first, second = padded[quotes + 1], padded[quotes + 2]
            out[quotes[np.isin(first, [ord(c) for c in "stmd"])]] = QUOTE_1
            for a, b in ("re", "ve", "ll"):
                out[quotes[(first == ord(a)) & (second == ord(b))]] = QUOTE_2
        return out

    def _scan(self, steps: np.ndarray) -> np.ndarray:
        """Composition of the first i functions, for every i."""
        if len(steps) <= 64:
            out = steps.copy()
            for i in range(1, len(out)):
                out[i] = self.compose[out[i - 1], out[i]]
            return out
        rows = -(-len(steps) // 64)
        blocks = np.full(rows * 64, self.of_symbol[GAP], np.uint16)
        blocks[:len(steps)] = steps
        blocks = np.ascontiguousarray(blocks.reshape(rows, 64).T)
        for i in range(1, 64):
            blocks[i] = self.compose[blocks[i - 1], blocks[i]]
        before = self._scan(blocks[-1])[:-1]
        blocks[:, 1:] = self.compose[before[None, :], blocks[:, 1:]]
        return blocks.T.ravel()[:len(steps)]

    def starts(self, codes: np.ndarray, gaps: np.ndarray) -> np.ndarray:
        symbols = self.symbols(codes, gaps)
        states = self.functions[self._scan(self.of_symbol[symbols]), NONE]
        return np.flatnonzero(self.fresh[np.concatenate([[NONE], states[:-1]]), symbols])


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """Join the adjacent pair of lowest rank, leftmost first, until none is in the vocabulary."""
    if piece in ranks:
        return (ranks[piece],)
    if len(piece) > 200:
        return _merge_long(piece, ranks)
    parts = [piece[i:i + 1] for i in range(len(piece))]
    found = [ranks.get(a + b, 1 << 30) for a, b in zip(parts, parts[1:])]
    while found and (best := min(found)) < 1 << 30:
        i = found.index(best)
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
        del found[i]
        if i < len(found):
            found[i] = ranks.get(parts[i] + parts[i + 1], 1 << 30)
        if i:
            found[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 30)
    return tuple(ranks[p] for p in parts)


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The same merges with a heap over linked parts, for pieces of any length."""
    import heapq

    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i:i + 2])) is not None]
    heapq.heapify(heap)
    alive = [True] * n
    while heap:
        _, i, stop = heapq.heappop(heap)
        j = end[i]
        if not alive[i] or j >= n or end[j] != stop or not alive[j]:
            continue
        end[i], alive[j] = stop, False
        if stop < n:
            before[stop] = i
            if (r := ranks.get(piece[i:end[stop]])) is not None:
                heapq.heappush(heap, (r, i, end[stop]))
        if (h := before[i]) >= 0 and (r := ranks.get(piece[h:stop])) is not None:
            heapq.heappush(heap, (r, h, stop))
    return tuple(ranks[piece[i:end[i]]] for i in range(n) if alive[i])


class Pieces(dict):
    """Token ids by piece, filled on first use."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks

    def __missing__(self, piece: str) -> tuple[int, ...]:
        ids = self[piece] = merge_pairs(piece.encode(), self.ranks)
        return ids


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode_texts(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text, with the byte offset at which each token starts.

    Returns ``key``, ``ids`` and ``offsets``, one row per row of ``docs``. A null or
    empty text has no tokens. ``rank_file`` must be readable on every executor.
    """
    runs = character_runs()
    arrays = StructType([StructField(c, ArrayType(IntegerType(), False)) for c in ("ids", "offsets")])

    def prepare():
        import pyarrow as pa

        splitter = Splitter(*runs)
        pieces = worker_memory(f"pieces of {rank_file}", lambda: Pieces(read_ranks(rank_file)))
        sizes = np.zeros(max(pieces.ranks.values()) + 1, np.int32)
        for token, rank in pieces.ranks.items():
            sizes[rank] = len(token)

        def encode(texts: list) -> dict:
            if len(pieces) > REMEMBERED_PIECES:
                pieces.clear()
            texts = [t or "" for t in texts]
            whole = "\0".join([*texts, ""])
            gaps = np.cumsum([len(t) + 1 for t in texts]) - 1
            starts = splitter.starts(np.frombuffer(whole.encode("utf-32-le"), np.uint32), gaps)
            last = np.searchsorted(starts, gaps)    # the piece that is the gap after each text
            edges = starts.tolist()
            found, counts, first = [], [], 0
            for stop in last.tolist():
                slices = map(slice, edges[first:stop], edges[first + 1:stop + 1])
                ids = list(chain.from_iterable(map(pieces.__getitem__, map(whole.__getitem__, slices))))
                found.append(np.array(ids, np.int32))
                counts.append(len(ids))
                first = stop + 1
            flat = np.concatenate(found)
            bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            ends = np.cumsum(sizes[flat], dtype=np.int64)
            before = np.concatenate([[0], ends])
            offsets = before[:-1] - np.repeat(before[bounds[:-1]], counts)
            lists = [pa.ListArray.from_arrays(pa.array(bounds), pa.array(a.astype(np.int32))) for a in (flat, offsets)]
            return dict(zip(("ids", "offsets"), lists))

        return encode

    return map_texts(docs, [key], text, arrays, prepare, limit=1 << 20)


def decode_ids(encoded: DataFrame, rank_file: str, keep: list[str], ids: str = "ids") -> DataFrame:
    """Add the bytes that each row's token ids stand for, as column ``bytes``, to the columns ``keep``.

    Null ids give null bytes.
    """
    source = encoded.select(*keep, ids)
    schema = StructType([*source.schema.fields[:-1], StructField("bytes", BinaryType())])

    def run(batches):
        import pyarrow as pa

        ranks = read_ranks(rank_file)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token

        def join(row):
            return b"".join(map(tokens.__getitem__, row.values.to_numpy().tolist())) if row.is_valid else None

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = pa.array([join(row) for row in part.column(len(keep))], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], texts], names=[*keep, "bytes"])

    return source.mapInArrow(run, schema)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text decoded from them."""
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), rank_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"), "ids")
    decoded = decode_ids(encoded, rank_file, ["doc_id", "n_tokens", "ids_sha256"])
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("bytes", 256).alias("decoded_sha256"))

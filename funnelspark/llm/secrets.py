"""Secrets in texts: fixed patterns, and a conditional random field for those in other forms.

The field tags every token as beginning a secret, continuing one or lying outside.
Its features are the token's shape, the two words before it, the word after it and
how much the whole file looks like configuration. It is fitted on lines written by
:func:`example_lines`, so no real credential is ever needed for training.
"""

from __future__ import annotations

import random
import re
import string
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from funnelspark.llm.texts import map_texts

ASSIGN = re.compile(r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ASSIGN_HINT = re.compile(r"(?ai:passw|secret|token|key)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "model")        # in the order that breaks ties between equal starts

TOKEN = re.compile(r"""[=:]|[^\x20\x09-\x0D=:,;"'(){}<>\[\]]+""")
CREDENTIAL_WORDS = re.compile(r"(?ai:passw|pwd|secret|token|key|bearer|auth|credential)")
LENGTH_STEPS = (4, 8, 12, 16, 20, 32, 40)
OUTSIDE, BEGIN, INSIDE = range(3)
ROLES = 4                                           # the token itself, one and two before it, one after it
N_FEATURES = 28
N_FILE_FEATURES = 4


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Matches of the fixed patterns, leftmost and non-overlapping within each kind."""
    spans = []
    if ASSIGN_HINT.search(text):
        spans += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        spans += [("access", m.start(), m.end()) for m in ACCESS.finditer(text)]
    return spans + [("hex", m.start(), m.end()) for m in HEX.finditer(text)]


def token_features(token: str) -> tuple[int, ...]:
    """Shape of one token as numbers below ``N_FEATURES``: equal shapes give equal tuples."""
    if token in ("=", ":"):
        return (0,)
    length = 1 + sum(len(token) >= step for step in LENGTH_STEPS)
    credential = (9,) if CREDENTIAL_WORDS.search(token) else ()
    if token.isalpha():
        return (length, 10 if token.islower() else 11 if token.istitle() else 12, *credential)
    digits = sum(map(str.isdigit, token))
    if not digits:
        return (length, 13, *credential)
    lower, upper = any(map(str.islower, token)), any(map(str.isupper, token))
    kinds = "".join("d" if c.isdigit() else "a" if c.isalpha() else "." for c in token)
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return (length, 14 + lower + 2 * upper, 18 + min(3, changes // 2), 22 + min(3, 4 * digits // len(token)),
            *((26,) if "@" in token or "://" in token or ".." in token else ()),
            *((27,) if "." in kinds else ()), *credential)


def file_feature(n_marks: int, n_tokens: int) -> int:
    """How much of a file are assignment marks, in four steps."""
    return sum(100 * n_marks > step * n_tokens for step in (0, 2, 10))


def example_lines(count: int = 1_500, seed: int = 7) -> list[tuple[list[str], list[int]]]:
    """Made-up token lines with tags: credentials in many forms among prose, settings, numbers and addresses."""
    pick = random.Random(seed)
    names = ["client_secret", "auth_token", "accessKey", "private_key", "db_password", "pwd", "signing-key",
             "credentials", "SECRET_KEY", "Bearer", "authorization"]
    plain = ["width", "name", "mode", "color", "version", "path", "level", "title"]

    def characters(alphabet, low, high):
        return "".join(pick.choices(alphabet, k=pick.randint(low, high)))

    def word():
        w = characters(string.ascii_lowercase + "éüñß", 1, 14)
        return pick.choice([w, w, w, w.title(), w.upper() + "!!", w + ".", w + pick.choice("%$#&*") * 3])

    def harmless():
        return pick.choice([
            [word()], [characters(string.digits, 1, 9)], [f"{pick.randint(1, 255)}.{pick.randint(0, 255)}.0.{pick.randint(1, 9)}"],
            [f"{characters('abcdefgh', 3, 9)}.{pick.randint(1, 999)}@mail{pick.randint(1, 9)}.example.com"],
            [f"+{pick.randint(1, 99)}", f"{pick.randint(100, 999)}-{pick.randint(1000, 9999)}"],
            [f"20{pick.randint(10, 30)}-0{pick.randint(1, 9)}-{pick.randint(10, 28)}"],
            [pick.choice(plain), pick.choice("=:"), pick.choice([word(), characters(string.digits, 1, 4)])],
            ["http", ":", f"//{characters('abcdef', 4, 9)}.example.net/{characters(string.ascii_lowercase, 3, 12)}/{pick.randint(1, 99999)}"]])

    def secret():
        mixed = string.ascii_letters + string.digits
        form = pick.choice([string.hexdigits.lower()[:16], mixed, mixed + "+/", mixed + "-_"])
        if pick.random() < 0.2:                     # written in groups
            return [characters(mixed, 8, 10) + pick.choice(string.digits) for _ in range(pick.randint(2, 4))]
        return [characters(form, 16, 48) + pick.choice(string.digits)]

    lines = []
    for _ in range(count):
        tokens, tags = [], []
        for _ in range(pick.randint(1, 5)):
            tokens += harmless()
        tags = [OUTSIDE] * len(tokens)
        if pick.random() < 0.5:
            value, name = secret(), [pick.choice(names)]
            lead = name + pick.choice([["="], [":"], ["="], []])
            tokens += lead + value
            tags += [OUTSIDE] * len(lead) + [BEGIN] + [INSIDE] * (len(value) - 1)
        tail = harmless()
        lines.append((tokens + tail, tags + [OUTSIDE] * len(tail)))
    return lines


def _design(features: list[tuple[int, ...]], file_kind: int) -> np.ndarray:
    """0/1 matrix of a token sequence: a block of features per role, then the file's."""
    out = np.zeros((len(features), ROLES * N_FEATURES + N_FILE_FEATURES), np.float32)
    out[:, ROLES * N_FEATURES + file_kind] = 1
    for i in range(len(features)):
        for role, j in enumerate((i, i - 1, i - 2, i + 1)):
            if 0 <= j < len(features):
                out[i, [role * N_FEATURES + f for f in features[j]]] = 1
    return out


@lru_cache(maxsize=1)
def fit_field(steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Weights of the field (features by tags, tags by next tags), by gradient ascent on the likelihood."""
    lines = example_lines()
    longest = max(len(tokens) for tokens, _ in lines)
    x = np.zeros((len(lines), longest, ROLES * N_FEATURES + N_FILE_FEATURES), np.float32)
    y, used = np.zeros((len(lines), longest), int), np.zeros((len(lines), longest), bool)
    for i, (tokens, tags) in enumerate(lines):
        marks = sum(t in "=:" for t in tokens)
        x[i, :len(tokens)] = _design([token_features(t) for t in tokens], file_feature(marks, len(tokens)))
        y[i, :len(tokens)], used[i, :len(tokens)] = tags, True
    flat = x.reshape(-1, x.shape[2])
    truth = np.eye(3)[y] * used[..., None]
    pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
    emit, move = np.zeros((x.shape[2], 3)), np.zeros((3, 3))
    squares = [np.full_like(emit, 1e-8), np.full_like(move, 1e-8)]
    for _ in range(steps):
        scores = np.exp(np.clip((flat @ emit.astype(np.float32)).reshape(*y.shape, 3).astype(float), -30, 30))
        scores[~used] = 1
        jumps = np.exp(move)
        ahead, back = np.zeros_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(1, keepdims=True)
        for t in range(1, longest):
            step = (ahead[:, t - 1] @ jumps) * scores[:, t]
            ahead[:, t] = np.where(used[:, t, None], step / np.maximum(step.sum(1, keepdims=True), 1e-300), 0)
        for t in range(longest - 2, -1, -1):
            step = (scores[:, t + 1] * back[:, t + 1]) @ jumps.T
            back[:, t] = np.where(used[:, t + 1, None], step / step.sum(1, keepdims=True), 1)
        tags = ahead * back
        tags /= np.maximum(tags.sum(2, keepdims=True), 1e-300)
        joint = ahead[:, :-1, :, None] * jumps * (scores * back)[:, 1:, None, :] * used[:, 1:, None, None]
        joint /= np.maximum(joint.sum((2, 3), keepdims=True), 1e-300)
        gradients = [flat.T @ ((truth - tags * used[..., None]).reshape(-1, 3)) - 0.5 * emit,
                     pairs - joint.sum((0, 1)) - 0.5 * move]
        for weights, gradient, square in zip((emit, move), gradients, squares):
            square += gradient ** 2
            weights += 0.5 * gradient / np.sqrt(square)
    return emit, move


class Tagger:
    """Best tags of a token sequence, decoding only around tokens that could be part of a secret.

    A token whose features speak for "outside" by more than its two transitions can
    outweigh is outside in every best sequence, so the text falls apart at such tokens
    and the rest decodes in short stretches.
    """

    def __init__(self, emit: np.ndarray, move: np.ndarray):
        self.roles, self.files = emit[:ROLES * N_FEATURES].reshape(ROLES, N_FEATURES, 3), emit[ROLES * N_FEATURES:]
        self.move = move
        around = move[:, None, :] + move.T[None, :, :]                    # from a through tag t to b, at [a, b, t]
        alone = np.concatenate([around.reshape(-1, 3), move, move.T, np.zeros((1, 3))])
        self.slack = (alone[:, 1:] - alone[:, :1]).max()
        self.shapes, self.tokens, self.table = {}, {}, np.zeros((ROLES, 0, 3))

    def shape(self, token: str) -> int:
        features = token_features(token)
        if features not in self.shapes:
            self.shapes[features] = len(self.shapes)
            self.table = np.concatenate([self.table, self.roles[:, list(features)].sum(1)[:, None]], axis=1)
        return self.shapes[features]

    def numbers(self, tokens: list[str]) -> np.ndarray:
        if len(self.tokens) > 400_000:
            self.tokens.clear()
        for token in set(tokens).difference(self.tokens):
            self.tokens[token] = self.shape(token)
        return np.fromiter(map(self.tokens.__getitem__, tokens), np.int32, len(tokens))

    def secrets(self, tokens: list[str]) -> list[tuple[int, int]]:
        """First and last token of every secret."""
        if not tokens:
            return []
        shapes = self.numbers(tokens)
        scores = self.table[0].take(shapes, 0)
        scores += self.files[file_feature(tokens.count("=") + tokens.count(":"), len(tokens))]
        scores[1:] += self.table[1].take(shapes[:-1], 0)
        scores[2:] += self.table[2].take(shapes[:-2], 0)
        scores[:-1] += self.table[3].take(shapes[1:], 0)
        places = np.flatnonzero(np.maximum(scores[:, BEGIN], scores[:, INSIDE]) - scores[:, OUTSIDE] + self.slack > 0)
        found = []
        for where in np.split(places, np.flatnonzero(np.diff(places) > 1) + 1) if len(places) else []:
            tags = self._viterbi(scores[where], where[0] > 0, where[-1] < len(tokens) - 1)
            for i, tag in zip(where.tolist(), tags):
                if tag == INSIDE and found and found[-1][1] == i - 1:
                    found[-1] = (found[-1][0], i)
                elif tag != OUTSIDE:
                    found.append((i, i))
        return found

    def _viterbi(self, scores: np.ndarray, after_outside: bool, before_outside: bool) -> list[int]:
        best = scores[0] + (self.move[OUTSIDE] if after_outside else 0)
        back = []
        for score in scores[1:]:
            ways = best[:, None] + self.move
            back.append(ways.argmax(0))
            best = ways.max(0) + score
        tag = int((best + (self.move[:, OUTSIDE] if before_outside else 0)).argmax())
        tags = [tag]
        for step in reversed(back):
            tags.append(tag := int(step[tag]))
        return tags[::-1]


def find_secrets(text: str, tagger: Tagger) -> list[tuple[str, int, int]]:
    """Spans of all secrets, by start and then by kind in the order of ``KINDS``."""
    spans = fixed = pattern_spans(text)
    found = tagger.secrets(TOKEN.findall(text))
    if found:
        at = [m.span() for m in TOKEN.finditer(text)]
        tagged = [("model", at[first][0], at[last][1]) for first, last in found]
        spans = fixed + [m for m in tagged if not any(s <= m[1] and m[2] <= e for _, s, e in fixed)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``spans``, the secrets of every whole text, to the columns ``keep``.

    A span has its kind (``assign``, ``access`` and ``hex`` from the fixed patterns,
    ``model`` from the field unless one pattern covers all of it), start and end in code
    points, the end exclusive. Spans are ordered by start, then by kind in that order. Spans
    of different kinds may overlap. A null or empty text has none.
    """
    field = fit_field()
    span = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType())])

    def prepare():
        tagger = Tagger(*field)
        return lambda texts: {"spans": [[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t or "", tagger)]
                                        for t in texts]}

    return map_texts(docs, keep, text, StructType([StructField("spans", ArrayType(span))]), prepare)


def redact(text: str, spans: list[tuple[int, int]], mark: str = "[secret]") -> str:
    """The text with every span replaced by ``mark``; overlapping spans become one."""
    out, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            out += [text[at:start], mark]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Add ``clean``, every whole text with its secrets replaced, to the columns ``keep``; null stays null."""
    field = fit_field()

    def prepare():
        tagger = Tagger(*field)
        return lambda texts: {"clean": [t and redact(t, [s[1:] for s in find_secrets(t, tagger)]) for t in texts]}

    return map_texts(docs, keep, text, StructType([StructField("clean", StringType())]), prepare)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of secrets of each pattern in every document, and all spans in writing."""
    found = scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), ["doc_id"])

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "model")
    return found.select("doc_id", *map(count, KINDS[:3]), F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(F.col("spans")).alias("spans"))

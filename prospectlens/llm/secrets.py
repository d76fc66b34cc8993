"""Secret scans: patterns for well-known forms, and character models for random strings of any other form.

A long string of letters, digits and a few signs is a secret if a Markov model of random strings explains it much
better than one of ordinary identifiers. The models are trained from labelled samples: strings that the patterns
found, random strings of common alphabets, and the other words of a bounded sample of documents, alone and put together
as names in programs, files and links are. UUIDs name things, so they are no secrets.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.llm.samples import bounded_sample

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_RUN = re.compile(r"[0-9a-f]{24,}")
#: Shortest value of an assignment.
LEAST_ASSIGNED = 6
#: What the character models judge: long enough to tell, with a letter, not part of a longer word, and no UUID.
UUID = r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![\w+/=-])"
CANDIDATE = re.compile(rf"(?<![\w+/=-])(?!{UUID})(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{{16,}}(?![\w+/=-])")
#: Fewest different characters of a random string; fewer make a pattern.
LEAST_DIFFERENT = 8
#: Words that show what ordinary identifiers look like.
WORD = re.compile(r"[A-Za-z0-9+/_=-]{6,}")
NAME_WORD = re.compile(r"\b[A-Za-z]{3,12}\b")
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Alphabets of random strings, the narrowest first.
RANDOM_ALPHABETS = {"hex": "0123456789abcdef", "upper": ALPHABET[:26] + ALPHABET[52:62], "mixed": ALPHABET[:62]}
KINDS = ("assign", "access", "hex", "random")
#: How much likelier, as a natural logarithm for each character, a secret is as a random string than as an identifier.
#: Of held-out strings of 16 letters and digits, 99 in 100 random ones lie above, and all names made of words below.
LEAST_LIKELIHOOD_RATIO = 1.75
#: What stands between the words of a name; without a sign or with a digit, each word begins with a capital.
NAME_SIGNS = ("", "_", "-", "/", "2")
SPAN_SCHEMA = "array<struct<kind:string,start:int,end:int>>"

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of what the patterns find; matches of one kind never overlap."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGNED.finditer(text) if len(m[1]) >= LEAST_ASSIGNED]
    spans += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    return spans + [(m.start(), m.end(), "hex") for m in HEX_RUN.finditer(text)]


def _codes(text: str) -> np.ndarray:
    table = np.full(128, len(ALPHABET), dtype="i8")
    table[[ord(c) for c in ALPHABET]] = range(len(ALPHABET))
    return table[np.frombuffer(text.encode("ascii"), "u1")]


class CharacterModels:
    """First-order Markov models by label; ``ordinary`` is what all others are compared with."""

    def __init__(self, pairs: Iterable[tuple[str, str, int]]):
        """``pairs``: label, two characters in a row, and how often they occur in the samples of that label."""
        counts: dict[str, np.ndarray] = {}
        for label, pair, n in pairs:
            table = counts.setdefault(label, np.full((len(ALPHABET),) * 2, 0.1))
            table[tuple(_codes(pair))] += n
        self._log = {label: np.log(t / t.sum(axis=1, keepdims=True)) for label, t in counts.items()}

    def ratio(self, text: str) -> float:
        """Log-likelihood of the best random model less that of ordinary identifiers."""
        codes = _codes(text)
        pairs = codes[:-1], codes[1:]
        random_ones = [table[pairs].sum() for label, table in self._log.items() if label != "ordinary"]
        return float(max(random_ones, default=-math.inf) - self._log["ordinary"][pairs].sum())


def _beside(pattern: re.Pattern, text: str, spans: list[Span]) -> Iterator[re.Match]:
    """Matches that overlap none of ``spans``; both are passed once, in text order."""
    ordered, i = sorted(spans), 0
    for match in pattern.finditer(text):
        while i < len(ordered) and ordered[i][1] <= match.start():
            i += 1
        if i == len(ordered) or ordered[i][0] >= match.end():
            yield match


def _names(words: list[str]) -> Iterator[str]:
    """Names of four neighbouring words each, joined in every way in turn."""
    for i in range(0, len(words) - 3, 4):
        sign = NAME_SIGNS[i // 4 % len(NAME_SIGNS)]
        yield sign.join(word.capitalize() if sign in ("", "2") else word.lower() for word in words[i : i + 4])


def find_secrets(text: str, models: CharacterModels) -> list[Span]:
    """All secrets of a text, by start and then in the order of ``KINDS``."""
    spans = pattern_spans(text)
    for match in list(_beside(CANDIDATE, text, spans)):
        value = match[0]
        if len(set(value)) >= LEAST_DIFFERENT and models.ratio(value) >= LEAST_LIKELIHOOD_RATIO * len(value):
            spans.append((*match.span(), "random"))
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2])))


def labelled_strings(text: str) -> Iterator[tuple[str, str]]:
    """Sample strings of a text: what the patterns found, by the narrowest alphabet that it fits, other words, and names."""
    spans = pattern_spans(text)
    for start, end, kind in spans:
        value = text[start:end]
        if kind != "assign":
            yield next((k for k, letters in RANDOM_ALPHABETS.items() if set(value) <= set(letters)), "mixed"), value
    for match in _beside(WORD, text, spans):
        yield "ordinary", match[0]
    for name in _names([match[0] for match in _beside(NAME_WORD, text, spans)]):
        yield "ordinary", name


def train_models(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 4000) -> CharacterModels:
    """Train on the words of at most ``size`` documents, and on 300 random strings of each alphabet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: Counter[tuple[str, str]] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                for label, value in labelled_strings(text or ""):
                    pairs.update((label, value[i : i + 2]) for i in range(len(value) - 1))
        rows = [{"label": label, "pair": pair, "n": n} for (label, pair), n in pairs.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("label", "string"), ("pair", "string"), ("n", "int64")]))

    sample = bounded_sample(documents.select(id_column, text_column), size, id_column).select(text_column)
    counted = sample.mapInArrow(count, "label string, pair string, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    pairs = [(row["label"], row["pair"], row["n"]) for row in counted.collect()]
    chance = random.Random(7)
    for label, letters in RANDOM_ALPHABETS.items():
        values = ["".join(chance.choices(letters, k=40)) for _ in range(300)]
        pairs += [(label, value[i : i + 2], 1) for value in values for i in range(39)]
    return CharacterModels([*pairs, ("ordinary", "an", 1)])


def secret_spans(text: Column, models: CharacterModels) -> Column:
    """The secrets of a text column as an array of kind, start and end (code points, end exclusive); null has none."""

    @F.pandas_udf(SPAN_SCHEMA)
    def scan(texts: pd.Series) -> pd.Series:
        found = [find_secrets(t, models) if t else [] for t in texts]
        return pd.Series([[{"kind": k, "start": s, "end": e} for s, e, k in spans] for spans in found])

    return scan(text)


def masked(text: Column, models: CharacterModels, mask: str = "[secret]") -> Column:
    """A text column with every secret replaced; null stays null."""

    def hide(value: str | None) -> str | None:
        if not value:
            return value
        parts, done = [], 0
        for start, end, _ in find_secrets(value, models):
            if end > done:
                parts += [value[done:start], mask] if start >= done else []
                done = end
        return "".join([*parts, value[done:]])

    @F.pandas_udf("string")
    def hide_all(texts: pd.Series) -> pd.Series:
        return pd.Series([hide(t) for t in texts], dtype=object)

    return hide_all(text)

"""Exact token counts of every prefix of a text, by dynamic programming over the pieces of a BPE tokenizer.

A BPE tokenizer leaves the tokens of a text's start as they are when more text follows in the same word, up to the
last merge that crosses the end. So the encoding of each prefix is that of a shorter prefix and one more token, and
that token is the only one that would not have merged with the token before it. One pass over a word finds the last
token and the count of every prefix, in time proportional to its length.

With the counts of all prefixes stored, cutting a text to a budget of tokens or asking what a passage costs is a look
into an array, without encoding anything again.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Chunks and words whose counts a worker remembers, and the longest ones worth it.
REMEMBERED, LONGEST_REMEMBERED = 700_000, 64
#: Pairs of tokens that a worker remembers.
PAIRS_REMEMBERED = 2_000_000
#: Code points of text whose counts leave a task together.
CHARACTERS_AT_ONCE = 1 << 21
#: What a normaliser never composes across: a run of white space, or a character with its accents.
CLUSTER = regex.compile(r"\p{White_Space}+|\X")
#: Precomposed Latin letters and signs behind them, each a piece of its own to any tokenizer.
PLAIN_CHUNK = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,;:!?|#$%&*]*)")
#: A clitic of several letters; cut in its middle, it is an apostrophe and a word.
LONG_CLITIC = re.compile(r"'[a-z]{2}")


class Merges:
    """The merges of a BPE model, to tell which tokens can stand next to each other."""

    def __init__(self, model: dict):
        end = model.get("end_of_word_suffix") or ""
        self._rank = {tuple(m.split(" ") if isinstance(m, str) else m): rank for rank, m in enumerate(model["merges"])}
        made = {}
        for left, right in self._rank:
            made.setdefault(left + right, (left, right))
        # For each token, its last parts from the single character up, each with the rank of the merge that ends it;
        # the same for its first parts.
        self._last = {token: [(token, math.inf)] for token in model["vocab"] if len(token.removesuffix(end)) == 1}
        self._first = dict(self._last)
        for token, (left, right) in made.items():
            if left in self._last and right in self._last and self._meeting(left, right) == (left, right):
                rank = self._rank[left, right]
                self._last[token] = [*self._last[right][:-1], (right, rank), (token, math.inf)]
                self._first[token] = [*self._first[left][:-1], (left, rank), (token, math.inf)]
        self._apart: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self._n_pairs = 0
        # finds all tokens in a word: each as it stands within words and as it ends them
        self._found = ahocorasick.Automaton()
        for text in {token.removesuffix(end) for token in self._last}:
            within, ending = (t if t in self._last else None for t in (text, text + end))
            self._found.add_word(text, (len(text), within, ending))
        self._found.make_automaton()

    def _meeting(self, left: str, right: str) -> tuple[str, str] | None:
        """The parts of two neighbouring tokens that merge with each other first, or None."""
        one, other = self._last[left], self._first[right]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = one[i], other[j]
            rank = self._rank.get((a, b), math.inf)
            if rank < a_ends and rank <= b_ends and rank < math.inf:
                return a, b
            if a_ends == b_ends == math.inf:
                return None
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _test(self, left: str | None, right: str) -> bool:
        """Whether the text of two tokens is encoded as these two; remembered in ``_apart``."""
        if self._n_pairs >= PAIRS_REMEMBERED:
            self._apart.clear()
            self._n_pairs = 0
        self._n_pairs += 1
        found = self._apart[left][right] = left is None or self._meeting(left, right) is None
        return found

    def prefix_counts(self, word: str) -> list[int]:
        """How many tokens ``word[:n]`` has as a word of its own, for n from 0 to its length."""
        apart = self._apart
        last: list[str | None] = [None] * (len(word) + 1)
        inner, whole = [0] * len(last), [0] * len(last)
        for place, (length, within, ending) in self._found.iter(word):
            stop, start = place + 1, place + 1 - length
            before = last[start]
            if within is not None and last[stop] is None:
                fits = apart[before].get(within)
                if self._test(before, within) if fits is None else fits:
                    last[stop] = within
                    inner[stop] = inner[start] + 1
            if ending is not None and not whole[stop]:
                fits = apart[before].get(ending)
                if self._test(before, ending) if fits is None else fits:
                    whole[stop] = inner[start] + 1
        return whole


def _steps(counts: list[int]) -> bytes:
    return array("i", map(sub, counts[1:], counts)).tobytes()


class PrefixCounter:
    """Counts the tokens of every prefix of a text as a BPE tokenizer file of the ``tokenizers`` library gives them."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            written = json.load(file)
        tokenizer = Tokenizer.from_file(path)
        self._normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merges = Merges(written["model"])
        special = [re.escape(token["content"]) for token in written["added_tokens"]]
        self._special = re.compile("|".join(special) or r"(?!)")
        # how the model spells the letters and signs of plain chunks
        plain = filter(PLAIN_CHUNK.fullmatch, map(chr, range(256)))
        self._spelling = {ord(c): self._pieces(self._normalize(c))[0][0] for c in plain}
        self._parts: dict[str, bytes] = {}
        self._chunks: dict[str, bytes] = {}

    def _part(self, part: str) -> bytes:
        """The changes within a run of plain letters, or of signs."""
        found = self._parts.get(part)
        if found is None:
            spelled = part.translate(self._spelling)
            counts = self._merges.prefix_counts(spelled)
            if len(spelled) > len(part):  # a letter of several bytes ends where its last byte does
                counts = [counts[n] for n in accumulate((len(self._spelling[ord(c)]) for c in part), initial=0)]
            found = _steps(counts)
            if len(self._parts) >= REMEMBERED:
                self._parts.clear()
            self._parts[part] = found
        return found

    def _ordinary(self, text: str) -> list[int]:
        """Counts of the prefixes of a text whose special strings are ordinary text."""
        normal = self._normalize(text)
        at_place, done, place = [0] * (len(normal) + 1), 0, 0
        for piece, (start, end) in self._pieces(normal):
            at_place[place + 1 : start + 1] = [done] * (start - place)
            counts, written = self._merges.prefix_counts(piece), normal[start:end]
            sizes = accumulate((len(character.encode()) for character in written), initial=0)
            at_place[start + 1 : end + 1] = [done + counts[size] for size in sizes][1:]
            if LONG_CLITIC.fullmatch(written):
                at_place[start + 2] = done + 2
            done, place = done + counts[-1], end
        at_place[place + 1 :] = [done] * (len(normal) - place)
        if text.isascii() and len(text) == len(normal):
            return at_place[1:]
        found, place = [], 0
        for cluster in CLUSTER.findall(text):
            size = len(self._normalize(cluster))
            composed = size != len(cluster)
            found += [at_place[place + size]] * len(cluster) if composed else at_place[place + 1 : place + size + 1]
            place += size
        return found

    def _changes(self, chunk: str) -> bytes:
        """By how much each code point of a chunk, and the space behind it, changes the count of tokens."""
        if len(chunk) <= LONGEST_REMEMBERED and (plain := PLAIN_CHUNK.fullmatch(chunk)):
            return b"".join([self._part(part) for part in plain.groups() if part]) + bytes(4)
        counts, begin = [0], 0
        for special in self._special.finditer(chunk):
            # cut within the special string, the text is ordinary up to there
            before = counts[-1]
            inside = [before, *(before + n for n in self._ordinary(chunk[begin : special.end()]))]
            counts += inside[1:-1] + [inside[special.start() - begin] + 1]
            begin = special.end()
        if begin < len(chunk):
            before = counts[-1]
            counts += [before + n for n in self._ordinary(chunk[begin:])]
        return _steps(counts) + bytes(4)

    def counts(self, text: str) -> np.ndarray:
        """How many tokens ``text[:n]`` has, for n from 0 to its length.

        Where accents are composed with the character before them, a cut between them counts as one behind them.
        """
        known, changes = self._chunks, []
        for chunk in text.replace("\n", " ").split(" "):  # white space of one character counts alike
            change = known.get(chunk)
            if change is None:
                change = self._changes(chunk)
                if len(chunk) <= LONGEST_REMEMBERED:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[chunk] = change
            changes.append(change)
        found = np.zeros(len(text) + 1, "<i4")
        np.cumsum(np.frombuffer(b"".join(changes), "<i4")[:-1], out=found[1:])
        return found


@lru_cache(maxsize=2)
def prefix_counter(path: str) -> PrefixCounter:
    """The counter for a tokenizer file; a Python worker keeps it from task to task."""
    return PrefixCounter(path)


def with_token_counts(documents: DataFrame, tokenizer: str, text_column: str = "text", out: str = "token_counts") -> DataFrame:
    """Add an array of token counts: element n is the number of tokens of the first n characters.

    ``tokenizer`` is a BPE tokenizer file of the ``tokenizers`` library. Special strings within a text count as it counts
    them by default, one token each; no begin, end or padding tokens are added. A null or empty text has the one
    element 0. Repeated rows and all other columns stay as they are; a column named ``out`` is replaced.
    """
    documents = documents.drop(out)
    place = documents.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(tokenizer)

        def counted(rows: pa.RecordBatch, counts: list[np.ndarray]) -> pa.RecordBatch:
            ends = np.cumsum([0, *map(len, counts)], dtype="i4")
            made = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(counts)))
            return pa.RecordBatch.from_arrays([*rows.columns, made], [*rows.schema.names, out])

        for batch in batches:
            counts, begin, waiting = [], 0, 0
            for row, text in enumerate(batch.column(place)):
                counts.append(counter.counts(text.as_py() or ""))
                waiting += len(counts[-1])
                if waiting >= CHARACTERS_AT_ONCE:
                    yield counted(batch.slice(begin, row + 1 - begin), counts)
                    counts, begin, waiting = [], row + 1, 0
            if counts:
                yield counted(batch.slice(begin), counts)

    return documents.mapInArrow(run, T.StructType([*documents.schema, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def total_tokens(counts: Column | str) -> Column:
    """Tokens of the whole text."""
    return F.element_at(counts, -1)


def tokens_between(counts: Column | str, start: Column | int, end: Column | int) -> Column:
    """By how many tokens the characters from ``start`` up to ``end`` lengthen the text before them."""
    counts = F.col(counts) if isinstance(counts, str) else counts
    return F.get(counts, end) - F.get(counts, start)


def longest_prefix(counts: Column | str, budget: int) -> Column:
    """The most characters from the start of a text that take at most ``budget`` tokens."""
    within = F.transform(F.reverse(counts), lambda n: n <= budget)
    return (F.size(counts) - F.array_position(within, True)).cast("int")

"""Byte-level BPE encoding and decoding from a file of ranks, by recursive DuckDB queries in each task.

The split pattern cuts a text into pieces. A recursive query holds the pieces that a task has not met before: it
joins the pairs of neighbouring tokens, by piece and position, with the table of merges, replaces each piece's
leftmost pair of the lowest rank, and goes on until no piece has a pair that merges. Decoding joins ids with the
vocabulary and puts the bytes together by ordered aggregation.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.llm.files import open_sequential

#: Cuts a text into pieces that are encoded separately (that of the 50,000-token vocabularies).
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same split for texts without characters beyond U+00FF, in plain character classes, which match faster.
LATIN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+| ?[0-9²³¹¼½¾]+"
    r"| ?[^\t-\r \x85\xa0A-Za-zªµºÀ-ÖØ-öø-ÿ0-9²³¹¼½¾]+|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+"
)
#: Longer pieces, in bytes, are merged with a heap: the query would take a step over the whole piece per merge.
LONGEST_PIECE = 500
#: What the steps of one query hold together, in ids: a piece of n bytes takes up to n steps with up to n ids each.
QUERY_IDS = 8_000_000
#: Texts that are encoded together.
TEXTS_AT_ONCE = 1024
#: Pieces and runs of ids that a worker remembers, none of them longer than so many characters.
REMEMBERED, LONGEST_REMEMBERED = 400_000, 64

ENCODE_PIECES = """
WITH RECURSIVE state(piece, ids) AS (
  SELECT piece, ids FROM pieces
 UNION ALL
  SELECT state.piece, ids[:place - 1] || [merged] || ids[place + 2:]
  FROM state JOIN (
    SELECT piece, (min(key) >> 32)::INTEGER AS merged, (min(key) & 4294967295)::INTEGER AS place
    FROM (
      SELECT piece, merged::BIGINT << 32 | place AS key
      FROM (
        SELECT piece, place, ids[place]::BIGINT << 32 | ids[place + 1] AS pair
        FROM (SELECT piece, ids, unnest(range(1, len(ids))) AS place FROM state)
      ) JOIN merges USING (pair)
    ) GROUP BY piece
  ) USING (piece)
)
SELECT arg_min(ids, len(ids)) AS ids FROM state GROUP BY piece ORDER BY piece
"""

#: Bytes are written as the characters of the same numbers.
DECODE_RUNS = """
SELECT string_agg(written, '' ORDER BY place) AS written
FROM (SELECT run, unnest(ids) AS id, unnest(range(len(ids))) AS place FROM runs) JOIN vocabulary USING (id)
GROUP BY run ORDER BY run
"""


def _lists(arrays: list[np.ndarray], name: str) -> pa.Table:
    ends = np.cumsum([0, *map(len, arrays)]).astype("i4")
    flat = np.concatenate(arrays).astype("i4")
    number = pa.array(np.arange(len(arrays)), "int32")
    return pa.table({name: number, "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))})


class BytePairs:
    """Encodes and decodes with one vocabulary, given as the rank (and id) of each token's bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._split_any = regex.compile(pattern).findall
        self._split_latin = re.compile(LATIN_PATTERN).findall if pattern == SPLIT_PATTERN else self._split_any
        self._of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self._merged = {
            (left, right): rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if (left := ranks.get(token[:cut])) is not None and (right := ranks.get(token[cut:])) is not None
        }
        self._con = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        merges = np.array([(left << 32 | right, merged) for (left, right), merged in self._merged.items()])
        self._load("merges", {"pair": merges[:, 0], "merged": merges[:, 1].astype("i4")})
        written = [token.decode("latin-1") for token in ranks]
        self._load("vocabulary", {"id": pa.array(ranks.values(), "int32"), "written": written})
        self._starts_run = np.zeros(max(ranks.values()) + 1, dtype=bool)
        self._starts_run[[rank for token, rank in ranks.items() if not token[:1].isalnum() and token[0] < 128]] = True
        self._pieces: dict[str, bytes] = {}
        self._runs: dict[bytes, bytes] = {}

    def _load(self, name: str, columns: dict) -> None:
        self._con.register("given", pa.table(columns))
        self._con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self._con.unregister("given")

    def _split(self, text: str) -> list[str]:
        return (self._split_latin if not text or max(text) <= "\xff" else self._split_any)(text)

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts as little-endian unsigned 32-bit integers."""
        return _look_up([self._split(text) for text in texts], self._pieces, self._encode_pieces)

    def _encode_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of pieces: one id for those that are tokens, merges for the others."""
        ids: dict[str, bytes] = {}
        todo: dict[str, bytes] = {}
        for piece in pieces:
            written = piece.encode()
            if written in self._ranks:
                ids[piece] = np.uint32(self._ranks[written]).tobytes()
            elif len(written) > LONGEST_PIECE:
                ids[piece] = np.array(self._merge_long(written), "<u4").tobytes()
            else:
                todo[piece] = written
        for part in _bounded(sorted(todo, key=lambda piece: len(todo[piece])), lambda piece: len(todo[piece]) ** 2):
            ids.update(zip(part, self._merge([todo[piece] for piece in part]), strict=True))
        return ids

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces, by the recursive query."""
        table = _lists([self._of_byte[np.frombuffer(piece, "u1")] for piece in pieces], "piece")
        self._con.register("pieces", table)
        ids = self._con.sql(ENCODE_PIECES).to_arrow_table()["ids"].combine_chunks()
        ends, flat = ids.offsets.to_numpy() * 4, ids.values.to_numpy().astype("<u4").tobytes()
        return [flat[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The ids of one long piece: the same merges in the same order, from a heap of pairs."""
        ids: list[int | None] = self._of_byte[np.frombuffer(piece, "u1")].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        merged, heap = self._merged, []

        def offer(place: int) -> None:
            if place >= 0 and after[place] < len(ids):
                pair = ids[place], ids[after[place]]
                if pair in merged:
                    heapq.heappush(heap, (merged[pair], place, pair))

        for place in range(len(ids) - 1):
            offer(place)
        while heap:
            rank, place, pair = heapq.heappop(heap)
            gone = after[place]
            if ids[place] is None or gone >= len(ids) or (ids[place], ids[gone]) != pair:
                continue
            ids[place], ids[gone], after[place] = rank, None, after[gone]
            if after[gone] < len(ids):
                before[after[gone]] = place
            offer(before[place])
            offer(place)
        return [i for i in ids if i is not None]

    def decode_all(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that ids stand for, looked up in runs that start at spaces and signs."""
        split = []
        for ids in encoded:
            cuts = (np.flatnonzero(self._starts_run[np.frombuffer(ids, "<u4")]) * 4).tolist()
            split.append([ids[a:b] for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True) if a < b])
        return _look_up(split, self._runs, self._decode_runs)

    def _decode_runs(self, runs: list[bytes]) -> dict[bytes, bytes]:
        self._con.register("runs", _lists([np.frombuffer(run, "<u4") for run in runs], "run"))
        written = self._con.sql(DECODE_RUNS).to_arrow_table()["written"].to_pylist()
        return {run: text.encode("latin-1") for run, text in zip(runs, written, strict=True)}


def _bounded(pieces: list[str], size: Callable[[str], int]) -> Iterator[list[str]]:
    """The pieces in parts that hold ``QUERY_IDS`` together at most."""
    part, held = [], 0
    for piece in pieces:
        if part and held + size(piece) > QUERY_IDS:
            yield part
            part, held = [], 0
        part.append(piece)
        held += size(piece)
    if part:
        yield part


def _look_up(split: list[list], known: dict, find: Callable[[list], dict]) -> list[bytes]:
    """Join what each part stands for. Parts that are not ``known`` are found together, and remembered if short."""
    missing = set().union(*split).difference(known)
    if len(known) + len(missing) > REMEMBERED:
        known.clear()
        missing = set().union(*split)
    new = find(list(missing)) if missing else {}
    short = {part: value for part, value in new.items() if len(part) <= LONGEST_REMEMBERED}
    known.update(short)
    if len(short) == len(new):
        return [b"".join(map(known.__getitem__, parts)) for parts in split]
    return [b"".join([known[p] if p in known else new[p] for p in parts]) for parts in split]


@lru_cache(maxsize=1)
def byte_pairs(path: str, pattern: str = SPLIT_PATTERN) -> BytePairs:
    """The vocabulary in a file of lines ``base64(token) rank``; a Python worker keeps it from task to task."""
    with open_sequential(path) as file:
        lines = file.read().splitlines()
    ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line)}
    return BytePairs(ranks, pattern)


def _map(rows: DataFrame, schema: str, step: Callable[[list], tuple[list[bytes], ...]]) -> DataFrame:
    """Apply ``step`` to the second column, some rows at a time."""
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                made = [pa.array(column, "binary") for column in step(part.column(1).to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], names)

    return rows.mapInArrow(run, schema)


def encode_texts(documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The ids of whole texts: ``doc_id`` and ``ids`` (little-endian unsigned 32-bit). A null text counts as empty."""

    def step(texts: list[str | None]) -> tuple[list[bytes]]:
        return (byte_pairs(ranks_path).encode_all([t or "" for t in texts]),)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_column)
    return _map(rows, "doc_id long, ids binary", step)


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """The bytes of what ``encode_texts`` returned: ``doc_id`` and ``decoded``. Null ids count as none."""

    def step(ids: list[bytes | None]) -> tuple[list[bytes]]:
        return (byte_pairs(ranks_path).decode_all([i or b"" for i in ids]),)

    return _map(encoded.select("doc_id", "ids"), "doc_id long, decoded binary", step)


def encode_and_decode(
    documents: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Both in one pass, so that a worker loads the vocabulary once: ``doc_id``, ``ids`` and ``decoded``."""

    def step(texts: list[str | None]) -> tuple[list[bytes], list[bytes]]:
        ids = byte_pairs(ranks_path).encode_all([t or "" for t in texts])
        return ids, byte_pairs(ranks_path).decode_all(ids)

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), text_column)
    return _map(rows, "doc_id long, ids binary, decoded binary", step)

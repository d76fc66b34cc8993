"""Packing examples into training sequences under several limits at once (vector bin packing).

A sequence has room for so many tokens, segments and loss-bearing tokens. Each sequence is filled with the example
whose needs point most in the direction of what is left (the largest dot product of the two, as shares of the
limits). When no example fits whole, the largest one is cut to fill the sequence. Each task packs the rows of its own
partition, a window of examples at a time. A sequence that another limit closes before it is full of tokens, and what
is left over at the end, are cut into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.llm.chunks import tokenizer_encoder

#: Tokens that a task gathers before it packs them.
WINDOW_TOKENS = 1 << 21
#: The needs of a group without examples: more than any sequence has room for.
GONE = 1e18
#: Texts that are tokenised together.
TEXTS_AT_ONCE = 256


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Example:
    """What remains of an example: its ids from ``start`` on, of which those from ``loss_from`` on bear loss."""

    key: int
    ids: np.ndarray
    start: int
    loss_from: int

    def loss(self, length: int) -> int:
        """Loss-bearing tokens among the next ``length``."""
        return max(0, self.start + length - max(self.start, self.loss_from))

    def longest(self, tokens: int, loss_tokens: int) -> int:
        """The longest head that needs no more than so many tokens and loss-bearing tokens."""
        free = max(0, self.loss_from - self.start)
        return min(len(self.ids) - self.start, tokens, free + loss_tokens)


#: A piece of a sequence: the example, its first id and its length.
Piece = tuple[Example, int, int]


def _take(example: Example, length: int) -> Piece:
    piece = (example, example.start, length)
    example.start += length
    return piece


class Waiting:
    """Examples that wait for a place, in groups with the same needs: a choice looks at each group once."""

    def __init__(self, limits: Limits):
        self._most = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float)
        self._groups: dict[tuple[int, int], int] = {}
        self._examples: list[list[Example]] = []
        self._needs = np.full((64, 3), GONE)
        self.left = 0

    def add(self, example: Example) -> None:
        tokens = len(example.ids) - example.start
        needs = tokens, example.loss(tokens)
        group = self._groups.setdefault(needs, len(self._examples))
        if group == len(self._examples):
            self._examples.append([])
            if group == len(self._needs):
                self._needs = np.concatenate([self._needs, np.full_like(self._needs, GONE)])
        self._needs[group] = needs[0], 1, needs[1]
        self._examples[group].append(example)
        self.left += 1

    def _pop(self, group: int) -> Example:
        example = self._examples[group].pop()
        if not self._examples[group]:
            self._needs[group] = GONE
        self.left -= 1
        return example

    def best(self, room: np.ndarray) -> Example | None:
        """Take out the example that fits whole and points most in the direction of ``room``; none may fit."""
        value = np.where((self._needs <= room).all(axis=1), (self._needs / self._most) @ (room / self._most), -1.0)
        group = int(value.argmax())
        return self._pop(group) if value[group] >= 0 else None

    def largest(self) -> Example:
        """Take out one of the examples with most tokens."""
        return self._pop(int(np.where(self._needs[:, 0] < GONE, self._needs[:, 0], -1).argmax()))


def pack(examples: list[Example], limits: Limits) -> Iterator[list[Piece]]:
    """Pack all of ``examples`` into sequences; only the last can have room for more tokens, unless another limit binds."""
    waiting = Waiting(limits)
    for example in examples:
        while example.longest(limits.tokens, limits.loss_tokens) == limits.tokens:
            yield [_take(example, limits.tokens)]
        while example.start < len(example.ids):
            part = _take(example, example.longest(limits.tokens, limits.loss_tokens))
            waiting.add(Example(example.key, example.ids[: part[1] + part[2]], part[1], example.loss_from))
    while waiting.left:
        room, sequence = np.array([limits.tokens, limits.segments, limits.loss_tokens], dtype=float), []
        while waiting.left and room[0] > 0 and room[1] > 0:
            # if none fits whole, the one that needs most is cut
            example = waiting.best(room) or waiting.largest()
            length = example.longest(int(room[0]), int(room[2]))
            if length:
                room -= (length, 1, example.loss(length))
                sequence.append(_take(example, length))
            if example.start < len(example.ids):
                waiting.add(example)
            if not length:
                break
        yield sequence


def in_powers_of_two(sequence: list[Piece]) -> Iterator[list[Piece]]:
    """Cut an unfilled sequence into sequences whose lengths are powers of two, longest first."""
    total, pieces = sum(length for _, _, length in sequence), list(reversed(sequence))
    for bit in reversed(range(total.bit_length())):
        room, part = total & 1 << bit, []
        while room:
            example, start, length = pieces.pop()
            if length > room:
                pieces.append((example, start + room, length - room))
                length = room
            part.append((example, start, length))
            room -= length
        if part:
            yield part


def without_padding(sequence: list[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """The sequence itself if it is full of tokens, else its parts with lengths that need no padding."""
    full = sum(length for _, _, length in sequence) == limits.tokens
    return iter([sequence]) if full else in_powers_of_two(sequence)


def pack_texts(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Tokenise whole texts and pack them into sequences; every id lies in exactly one piece.

    ``end_id`` follows every text. With ``prompt_column``, the prompt's ids come first and bear no loss. Null texts
    and prompts count as empty. Returns a row per piece: ``doc_id``, ``start`` (ids of the text before it), ``ids``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence. Nothing is
    shuffled, and a task that runs again packs its rows in the same way.
    """
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, next_id = tokenizer_encoder(tokenizer_path), TaskContext.get().partitionId() << 33
        window: list[Example] = []
        doc_ids: dict[int, int | None] = {}
        gathered = n_read = 0

        def rows(sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal next_id
            out = []
            for sequence in (part for whole in sequences for part in without_padding(whole, limits)):
                offset = 0
                for example, start, length in sequence:
                    ids = example.ids[start : start + length].tobytes()
                    out.append((doc_ids[example.key], start, ids, sizes[example.key], next_id, offset))
                    offset += length
                next_id += 1
                if len(out) >= 2000:
                    yield _batch(out)
                    out = []
            if out:
                yield _batch(out)

        sizes: dict[int, int] = {}
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                keys, prompts, texts = (c.to_pylist() for c in batch.slice(begin, TEXTS_AT_ONCE).columns)
                heads = encoder.encode_all([p or "" for p in prompts]) if prompt_column else [b""] * len(keys)
                bodies = encoder.encode_all([t or "" for t in texts])
                for doc_id, head, body in zip(keys, heads, bodies, strict=True):
                    ids = np.append(np.frombuffer(head + body, "<u4"), np.uint32(end_id))
                    doc_ids[n_read], sizes[n_read] = doc_id, len(ids)
                    window.append(Example(n_read, ids, 0, len(head) // 4))
                    gathered, n_read = gathered + len(ids), n_read + 1
                if gathered >= WINDOW_TOKENS:
                    full, last = _split_last(pack(window, limits), limits)
                    yield from rows(full)
                    window = [Example(e.key, e.ids[: s + n], s, e.loss_from) for e, s, n in last]
                    kept = {e.key for e in window}
                    doc_ids = {k: v for k, v in doc_ids.items() if k in kept}
                    sizes = {k: v for k, v in sizes.items() if k in kept}
                    gathered = sum(len(e.ids) - e.start for e in window)
        full, last = _split_last(pack(window, limits), limits)
        yield from rows([*full, last])

    def _batch(out: list[tuple]) -> pa.RecordBatch:
        kinds = ["int64", "int64", "binary", "int64", "int64", "int64"]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)], names)

    prompt = F.col(prompt_column) if prompt_column else F.lit(None).cast("string")
    rows = examples.select(F.col(id_column).cast("long"), prompt, F.col(text_column))
    return rows.mapInArrow(
        run, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"
    )


def _split_last(sequences: Iterator[list[Piece]], limits: Limits) -> tuple[list[list[Piece]], list[Piece]]:
    """The sequences, and apart from them the last one if it has room for more tokens."""
    packed = list(sequences)
    if packed and sum(length for _, _, length in packed[-1]) < limits.tokens:
        return packed[:-1], packed[-1]
    return packed, []

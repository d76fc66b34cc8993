"""Tokenising long texts word by word, with the ids of known words remembered.

Byte-level and word-end BPE tokenizers split a text before they merge, and a space or newline between two
visible characters always starts a new piece. The ids of a text are therefore the ids of its
white-space-delimited chunks one after the other, and a chunk that was met before need not be encoded again.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

#: Two white-space characters in a row; texts with such runs take the slower, general split.
WHITE_RUN = re.compile(r"\s\s")
#: A space before a visible character: the only place where a general text is cut.
WORD_START = re.compile(r" (?=\S)")
#: Chunks longer than this are encoded each time; they hardly ever repeat.
LONGEST_REMEMBERED = 64
#: Words and punctuation whose ids are remembered apart from the chunks that they form.
PARTS_REMEMBERED = 400_000
#: A word of precomposed Latin letters and the punctuation behind it; tokenizers always split between the two.
PLAIN_WORD = re.compile(r"([ \n]?)([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?|#$%&*]*)")


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering the ids of short chunks.

    ``encode_chunks`` takes a list of strings and returns the ids of each. At most ``capacity`` chunks are
    remembered; when they are exceeded, the memory starts anew, so that a worker's memory stays bounded.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[bytes]], vocabulary: int, capacity: int = 500_000):
        self.vocabulary = vocabulary
        self._encode_chunks = encode_chunks
        self._capacity = capacity
        self._known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """The ids of one whole text as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of several whole texts; their unknown chunks are encoded together."""
        split = [_chunks(text) for text in texts]
        known = self._known
        missing = set().union(*split).difference(known)
        if len(known) + len(missing) > self._capacity:
            known.clear()
            missing = set().union(*split)
        todo = list(missing)
        new = dict(zip(todo, self._encode_chunks([_written(c) for c in todo]), strict=True)) if todo else {}
        if len(new) > self._capacity or any(len(c) > LONGEST_REMEMBERED for c in todo):
            encoded = [b"".join([known[c] if c in known else new[c] for c in chunks]) for chunks in split]
            room = self._capacity - len(known)
            known.update([(c, ids) for c, ids in new.items() if len(c) <= LONGEST_REMEMBERED][:room])
            return encoded
        known.update(new)
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]


def _chunks(text: str) -> list[str]:
    """The chunks of ``text``; see ``_written`` for how they name what they stand for."""
    if WHITE_RUN.search(text):
        chunks = WORD_START.split(text)
    else:
        chunks = text.replace("\n", " \n").split(" ")
        if chunks[-1] == "" and len(chunks) > 1:  # the text ends with one space
            chunks[-1] = "\r "
    chunks[0] = "\r" + chunks[0]
    return chunks


def _written(chunk: str) -> str:
    """The part of the text that a chunk stands for.

    A plain chunk follows a space, which was cut off. One that starts with a newline is complete, and a leading
    carriage return marks one that is complete without it.
    """
    if chunk[:1] == "\r":
        return chunk[1:]
    return chunk if chunk[:1] == "\n" else " " + chunk


class _Spelling(dict):
    """How a tokenizer's model spells each single character, asked of the tokenizer on first use."""

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        written = chr(code)
        if self._tokenizer.normalizer is not None:
            written = self._tokenizer.normalizer.normalize_str(written)
        self[code] = "".join(piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(written))
        return self[code]


@lru_cache(maxsize=2)
def tokenizer_encoder(path: str) -> ChunkEncoder:
    """An encoder for a BPE tokenizer file of the ``tokenizers`` library, without special tokens.

    A Python worker keeps it from task to task.

    Plain words go straight to the tokenizer's BPE model, which costs half as much as its whole pipeline; all
    other chunks take the pipeline.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    model, spelling = tokenizer.model, _Spelling(tokenizer)
    parts: dict[str, bytes] = {}

    def whole(chunk: str) -> bytes:
        return array("I", tokenizer.encode(chunk, add_special_tokens=False).ids).tobytes()

    def remembered(part: str, encode: Callable[[str], bytes]) -> bytes:
        ids = parts.get(part)
        if ids is None:
            if len(parts) >= PARTS_REMEMBERED:
                parts.clear()
            ids = parts[part] = encode(part)
        return ids

    def word_ids(word: str) -> bytes:
        return array("I", [token.id for token in model.tokenize(word.translate(spelling))]).tobytes()

    def encode_chunks(chunks: list[str]) -> Iterable[bytes]:
        for chunk in chunks:
            plain = PLAIN_WORD.fullmatch(chunk) if len(chunk) <= LONGEST_REMEMBERED else None
            if plain is None:
                yield whole(chunk)
                continue
            lead, word, tail = plain.groups()
            if lead == "\n":
                ids = remembered(lead, whole) + remembered(word, word_ids)
            else:
                ids = remembered(lead + word, word_ids)
            yield ids + remembered(tail, whole) if tail else ids

    return ChunkEncoder(encode_chunks, tokenizer.get_vocab_size())

"""Token files: the ids of many documents, each id in as few bits as the vocabulary needs.

Layout, all numbers little-endian::

    blocks    BLOCK ids each, ``width`` bits an id, 64 ids in ``width`` 64-bit words; the last is filled with 0
    offsets   uint64 per block: where it starts in the file
    doc ids   int64 per document, then one byte per document: 1 where the id is null
    starts    uint64 per document and one more: how many ids of the file come before it
    footer    FOOTER: width, number of ids, number of blocks, number of documents, start of ``offsets``, magic

Every block starts at a known place and unpacks with a few vectorised operations, so any range of ids can be
read without the ids before it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospectlens.llm.chunks import tokenizer_encoder
from prospectlens.llm.files import new_file, open_output, open_random
from prospectlens.session import materialize

BLOCK = 4096
FOOTER = struct.Struct("<QQQQQ8s")
MAGIC = b"TOKPACK1"
#: Blocks that are packed, written and read together.
BLOCKS_AT_ONCE = 64
#: Texts that are tokenised together.
TEXTS_AT_ONCE = 256


def pack_ids(ids: np.ndarray, width: int) -> np.ndarray:
    """Pack a multiple of 64 ids into 64-bit words, ``width`` bits an id."""
    rows = ids.reshape(-1, 64).astype("<u8")
    words = np.zeros((len(rows), width), dtype="<u8")
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        words[:, word] |= rows[:, lane] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= rows[:, lane] >> np.uint64(64 - shift)
    return words


def unpack_ids(words: np.ndarray, width: int) -> np.ndarray:
    """The ids that ``pack_ids`` packed."""
    words = words.reshape(-1, width)
    ids = np.empty((len(words), 64), dtype="<u4")
    mask = np.uint64((1 << width) - 1)
    for lane in range(64):
        word, shift = divmod(lane * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        ids[:, lane] = value & mask
    return ids.reshape(-1)


class TokenFileWriter:
    """Writes one token file, document by document, holding at most a few blocks of ids."""

    def __init__(self, stream, vocabulary: int):
        self._stream, self._limit = stream, vocabulary
        self._width = max(1, (vocabulary - 1).bit_length())
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._offsets: list[int] = []
        self._doc_ids: list[int] = []
        self._null: list[int] = []
        self._starts = [0]

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >= self._limit:
            raise ValueError(f"id {int(ids.max())} is outside the vocabulary of {self._limit}")
        self._doc_ids.append(0 if doc_id is None else doc_id)
        self._null.append(doc_id is None)
        self._starts.append(self._starts[-1] + len(ids))
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= BLOCK * BLOCKS_AT_ONCE:
            self._write_blocks()

    def _write_blocks(self, last: bool = False) -> None:
        ids = np.concatenate(self._waiting) if self._waiting else np.empty(0, "<u4")
        whole = len(ids) if last else len(ids) // BLOCK * BLOCK
        self._waiting, self._n_waiting = [ids[whole:]], len(ids) - whole
        for begin in range(0, whole, BLOCK * BLOCKS_AT_ONCE):
            part = ids[begin : min(whole, begin + BLOCK * BLOCKS_AT_ONCE)]
            part = np.pad(part, (0, -len(part) % BLOCK))
            position = self._stream.tell()
            self._offsets += range(position, position + len(part) * self._width // 8, BLOCK * self._width // 8)
            self._stream.write(pack_ids(part, self._width).tobytes())

    def close(self) -> None:
        self._write_blocks(last=True)
        index = self._stream.tell()
        self._stream.write(np.array(self._offsets, "<u8").tobytes())
        self._stream.write(np.array(self._doc_ids, "<i8").tobytes() + np.array(self._null, "u1").tobytes())
        self._stream.write(np.array(self._starts, "<u8").tobytes())
        counts = (self._width, self._starts[-1], len(self._offsets), len(self._doc_ids), index)
        self._stream.write(FOOTER.pack(*counts, MAGIC))
        self._stream.close()

    @property
    def n_tokens(self) -> int:
        return self._starts[-1]


class TokenFile:
    """Reads a token file: any range of its ids, or its documents one after the other."""

    def __init__(self, file):
        self._file = file
        file.seek(file.size() - FOOTER.size)
        self.width, self.n_tokens, n_blocks, n_docs, index, magic = FOOTER.unpack(file.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError("not a token file")
        file.seek(index)
        self._offsets = np.frombuffer(file.read(8 * n_blocks), "<u8")
        ids, null = np.frombuffer(file.read(8 * n_docs), "<i8"), np.frombuffer(file.read(n_docs), "u1")
        self.doc_ids = [None if missing else int(i) for i, missing in zip(ids, null, strict=True)]
        self.starts = np.frombuffer(file.read(8 * (n_docs + 1)), "<u8").astype("i8")

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive) of the file."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(f"{start}:{stop} of {self.n_tokens} ids")
        if start == stop:
            return np.empty(0, "<u4")
        first, last = start // BLOCK, (stop - 1) // BLOCK
        self._file.seek(int(self._offsets[first]))
        packed = self._file.read((last - first + 1) * BLOCK * self.width // 8)
        return unpack_ids(np.frombuffer(packed, "<u8"), self.width)[start - first * BLOCK : stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, number of ids before it in the file, and its ids; reads neighbours together."""
        begin = 0
        while begin < len(self.doc_ids):
            reach = int(self.starts[begin]) + BLOCK * BLOCKS_AT_ONCE
            end = max(begin + 1, int(np.searchsorted(self.starts, reach, side="right")) - 1)
            low = int(self.starts[begin])
            ids = self.ids(low, int(self.starts[end]))
            for k in range(begin, end):
                yield self.doc_ids[k], int(self.starts[k]), ids[self.starts[k] - low : self.starts[k + 1] - low]
            begin = end


def write_token_files(
    documents: DataFrame, tokenizer_path: str, end_id: int, folder: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Tokenise whole texts and write them in ascending id order, one file for each range of document ids.

    ``end_id`` follows every document. A null text counts as empty; documents without an id come first, and rows
    that share an id stand next to each other in any order. Returns a row per file: ``path``, ``n_docs``,
    ``n_tokens`` and ``tokens_before`` (ids in all files before it).
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, path, first = None, None, "", None
        for batch in batches:
            for begin in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(begin, TEXTS_AT_ONCE)
                doc_ids, texts = (column.to_pylist() for column in part.columns)
                if writer is None:
                    encoder, path, first = tokenizer_encoder(tokenizer_path), new_file(folder, ".tok"), doc_ids[0]
                    writer = TokenFileWriter(open_output(path), max(encoder.vocabulary, end_id + 1))
                for doc_id, ids in zip(doc_ids, encoder.encode_all([t or "" for t in texts]), strict=True):
                    writer.add(doc_id, np.append(np.frombuffer(ids, "<u4"), np.uint32(end_id)))
        if writer is not None:
            writer.close()
            row = {"path": path, "first_id": first, "n_docs": len(writer._doc_ids), "n_tokens": writer.n_tokens}
            yield pa.RecordBatch.from_pylist([row], schema=FILES)

    FILES = pa.schema([("path", "string"), ("first_id", "int64"), ("n_docs", "int64"), ("n_tokens", "int64")])
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    in_order = rows.repartitionByRange("id").sortWithinPartitions("id")
    files = materialize(
        in_order.mapInArrow(write, "path string, first_id long, n_docs long, n_tokens long"), "token-files"
    )
    before = Window.orderBy(F.col("first_id").asc_nulls_first(), "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0).cast("long")))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: a row per document with where it starts, its length and the CRC-32 of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                with open_random(row["path"]) as file:
                    rows = []
                    for doc_id, start, ids in TokenFile(file).documents():
                        rows.append((doc_id, row["tokens_before"] + start, len(ids), zlib.crc32(ids.tobytes())))
                        if len(rows) == 10_000:
                            yield _table(rows)
                            rows = []
                    yield _table(rows)

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, "int64") for c in columns], names)

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    spread = files.select("path", "tokens_before").repartition(max(1, files.count()))
    return spread.mapInArrow(read, ", ".join(f"{name} long" for name in names))


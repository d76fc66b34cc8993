"""Near-duplicate documents by order min-hash, checked by banded alignment.

A document is the sequence of its five-word shingles, each labelled with how often it occurred before. A sketch takes
the labelled shingles with the smallest hashes and keeps them in text order, so it is equal for texts that share most
shingles *in the same order*. Documents with an equal sketch are candidates. The similarity of two documents is the
number of shingles in their longest common subsequence over the number in either of them; it never exceeds the
similarity of the sets, and equals it where no passage was moved.

Exact copies are one document from the start. Large groups are then merged by a few comparisons: within a bucket of equal
sketches, documents meet some pivots rather than one another. What is left is compared in full. Two similar documents
share one of their rarest shingles, whatever the order of rarity, so every pair of documents of different classes that
share such a shingle, and whose sizes and places allow the similarity, is aligned. Thus no link between two classes
depends on which of their members met before.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.llm.samples import bounded_sample
from prospectlens.session import materialize

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Sketches per document, and shingles in each. Documents of similarity 0.8 share one with a chance of 0.9999.
SKETCHES, SHINGLES_IN_SKETCH = 16, 3
#: Pivots that a class meets in each bucket, by round.
PIVOTS = (1, 3)
#: Documents that show which shingles are common, and how many common ones are told apart.
SAMPLE, COMMON_SHINGLES = 4000, 200_000
#: Documents of a rare shingle that one task compares with the others.
DOCUMENTS_AT_ONCE = 2000
#: 64-bit words that hold, for every document, which of their bits an odd number of its shingles fall on.
PARITY_WORDS = 8
#: One in so many of the pairs that are left is aligned before the others.
EARLY_PAIRS = 10
#: Links that are put together in memory; more are put together by joins.
LINKS_IN_MEMORY = 200_000
SIGNS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
SEEDS = np.random.default_rng(7).integers(1, 2**63, SKETCHES, dtype="u8") * np.uint64(2) + np.uint64(1)


def words(text: str) -> np.ndarray:
    """A 32-bit hash per word, in lower case and without ASCII signs; texts of nothing but signs keep them."""
    written = text.lower().encode()
    found = written.translate(None, SIGNS).split() or written.split()
    return np.fromiter(map(crc32, found), "<u4", len(found))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(hashed_words: np.ndarray) -> np.ndarray:
    """A 64-bit hash per five-word window; shorter texts are one shingle, empty ones have none."""
    if not len(hashed_words):
        return np.empty(0, "u8")
    size = min(SHINGLE_WORDS, len(hashed_words))
    windows = np.zeros(len(hashed_words) - size + 1, "u8")
    for k in range(size):
        windows = _mix(windows + hashed_words[k : k + len(windows)] + np.uint64(1))
    return windows


def labelled(sequence: np.ndarray) -> np.ndarray:
    """Each shingle hashed with the number of equal ones before it."""
    order = np.argsort(sequence, kind="stable")
    ordered = sequence[order]
    place = np.arange(len(sequence))
    first = np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(sequence)]
    before = np.empty(len(sequence), "u8")
    before[order] = place - np.maximum.accumulate(np.where(first, place, 0))
    return np.where(before > 0, _mix(sequence + before), sequence)


def sketches(sequence: np.ndarray) -> list[int]:
    """The order min-hash sketches of labelled shingles, each as one number; equal ones make two documents candidates."""
    if not len(sequence):
        return []
    size, found = min(SHINGLES_IN_SKETCH, len(sequence)), []
    at_once = max(1, (1 << 21) // len(sequence))
    for begin in range(0, SKETCHES, at_once):
        hashed = _mix(sequence * SEEDS[begin : begin + at_once, None])
        smallest = np.sort(np.argpartition(hashed, size - 1, axis=1)[:, :size], axis=1)
        key = SEEDS[begin : begin + at_once].copy()
        for column in sequence[smallest].T:
            key = _mix(key + column)
        found += key.astype("i8").tolist()
    return found


def aligned(one: list[int], other: list[int], band: int) -> int:
    """Length of the longest common subsequence whose partners are at most ``band`` places apart.

    A bit per place of ``one`` within the band says where the length grows; one sum per place of ``other`` updates all.
    """
    places: dict[int, int] = {}
    for place, value in enumerate(one):
        places[value] = places.get(value, 0) | 1 << place
    grows_not, low, high, length = 0, 0, 0, 0
    for place, value in enumerate(other):
        start, end = min(len(one), max(0, place - band)), min(len(one), place + band + 1)
        if start > low:
            passed = start - low
            length += passed - (grows_not & (1 << passed) - 1).bit_count()
            grows_not >>= passed
            low = start
        grows_not |= (1 << end - low) - (1 << high - low) if end > high else 0
        high = max(high, end)
        if equal := places.get(value, 0) >> low & grows_not:
            grows_not = (grows_not + equal | grows_not - equal) & (1 << high - low) - 1
    return length + (high - low) - grows_not.bit_count()


def similarity(one: np.ndarray, other: np.ndarray, least: float = LEAST_SIMILARITY) -> float:
    """Similarity of two documents, given as their hashed words; 0 where it is below ``least``."""
    a, b = shingles(one), shingles(other)
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    if not total or min(len(a), len(b)) < needed - 1e-9:
        return 0.0
    if np.isin(a, b).sum() < needed - 1e-9:
        return 0.0
    length = aligned(a.tolist(), b.tolist(), band=int(total - 2 * needed) + 1)
    return length / (total - length) if length >= needed - 1e-9 else 0.0


def _components_in_memory(links: DataFrame) -> DataFrame:
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.get(node, node)) != node:
            root[node] = root.get(above, above)
            node = above
        return node

    table = links.select("a", "b").toArrow()
    for a, b in zip(table["a"].to_pylist(), table["b"].to_pylist(), strict=True):
        one, other = find(a), find(b)
        root[max(one, other)] = min(one, other)
    nodes = [node for node, above in root.items() if node != above]
    made = pa.table({"node": pa.array(nodes, "int64"), "root": pa.array(map(find, nodes), "int64")})
    return links.sparkSession.createDataFrame(made)


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns ``a`` and ``b``): ``node`` and ``root``, the smallest node it reaches.

    Many links are put together by large and small stars in turn: every node points its larger neighbours, then its
    smaller ones, to the smallest. Roots themselves are not listed.
    """
    if links.count() <= LINKS_IN_MEMORY:
        return _components_in_memory(links)

    def to_smallest(edges: DataFrame) -> DataFrame:
        return edges.groupBy("a").agg(F.min("b").alias("least"))

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(to_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        large = large.distinct()
        least = to_smallest(large)
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(small.unionByName(least.withColumnRenamed("least", "b")).distinct(), "components")
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _sketched(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch.column(2).to_pylist():
                sequence = labelled(shingles(words(text)))
                sizes.append(len(sequence))
                found.append(sketches(sequence))
            made = [pa.array(sizes, "int64"), pa.array(found, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *made], ["id", "copy", "size", "sketches"])

    return documents.select("id", "copy", "text").mapInArrow(run, "id long, copy string, size long, sketches array<long>")


def _hashed_words(documents: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([words(text).tobytes() for text in batch.column(1).to_pylist()], "binary")
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "words"])

    return documents.select("id", "text").mapInArrow(run, "id long, words binary")


def _linked(pairs: DataFrame, hashed: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a`` and ``b``) that are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (c.to_pylist() for c in batch.columns[2:])
            alike = [
                similarity(np.frombuffer(x, "<u4"), np.frombuffer(y, "<u4")) > 0 for x, y in zip(one, other, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(alike, "bool"))

    left, right = (hashed.select(F.col("id").alias(k), F.col("words").alias(f"{k}_words")) for k in "ab")
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "a_words", "b_words")
    return both.mapInArrow(run, "a long, b long")


def _common_shingles(hashed: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that several documents of a sample hold, in order, and how many do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for written in batch.column(0).to_pylist():
                sequence = labelled(shingles(np.frombuffer(written, "<u4")))
                yield pa.RecordBatch.from_arrays([pa.array(sequence.astype("i8"))], ["shingle"])

    sample = bounded_sample(hashed, SAMPLE, "id").select("words")
    counted = sample.mapInArrow(run, "shingle long").groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    most = counted.orderBy(F.desc("n"), "shingle").limit(COMMON_SHINGLES).collect()
    found = np.array([tuple(row) for row in most], "i8").reshape(-1, 2)
    found = found[np.argsort(found[:, 0].astype("u8"))]
    return found[:, 0].astype("u8"), found[:, 1]


def rarest(sequence: np.ndarray, common: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest of some labelled shingles, rarest first: so many that every similar document holds one of them."""
    often = np.zeros(len(sequence), "i8")
    if len(common):
        place = np.minimum(np.searchsorted(common, sequence), len(common) - 1)
        often = np.where(common[place] == sequence, counts[place], 0)
    least_shared = int(np.ceil(LEAST_SIMILARITY * len(sequence) - 1e-6))
    return sequence[np.lexsort((sequence, often))][: len(sequence) - least_shared + 1]


def parities(sequence: np.ndarray) -> np.ndarray:
    """For each of some bits, whether an odd number of shingles fall on it.

    Two documents differ in no more of these bits than in shingles.
    """
    odd = np.bincount((_mix(sequence) % np.uint64(64 * PARITY_WORDS)).astype("i8"), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype("u1"), bitorder="little").view("<i8")


def _rare_shingles(hashed: DataFrame, common: np.ndarray, counts: np.ndarray) -> DataFrame:
    """A row for each of the rarest shingles of every document, with its place among them; the first has the parities."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, root, written in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sequence = labelled(shingles(np.frombuffer(written, "<u4")))
                found = rarest(sequence, common, counts).astype("i8")
                same = [np.full(len(found), value) for value in (doc, root, len(sequence))]
                columns = [pa.array(c, "int64") for c in (*same, found, np.arange(len(found)))]
                bits = pa.array([parities(sequence).tolist(), *[None] * (len(found) - 1)][: len(found)], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*columns, bits], ["id", "root", "size", "shingle", "place", "bits"])

    schema = "id long, root long, size long, shingle long, place long, bits array<long>"
    return hashed.select("id", "root", "words").mapInArrow(run, schema)


def _shared_shingles(hashed: DataFrame) -> DataFrame:
    """The rarest shingles of every document that one with another ``root`` has among its rarest too.

    Copies of a passage share many shingles. Those that exactly the same documents hold are one row a document, with the
    first of their places, so that two documents meet once and not for every shingle.
    """
    rare = materialize(_rare_shingles(hashed, *_common_shingles(hashed)), "rare-shingles")
    holders = F.bit_xor(F.xxhash64("id")).alias("holders")
    held = rare.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most"), F.count("*").alias("n"), holders)
    parts = F.ceil(F.col("n") / DOCUMENTS_AT_ONCE).alias("parts")
    shared = rare.drop("root", "bits").join(held.where("least < most").select("shingle", "holders", parts), "shingle")
    places = shared.groupBy("id", "size", "holders", "parts").agg(F.min("place").alias("place"))
    return places.withColumnRenamed("holders", "shingle").join(rare.where("place = 0").select("id", "bits"), "id")


def _pairs_of_classes(shared: DataFrame, one_in: int) -> DataFrame:
    """One in so many of the pairs (``a`` and ``b``) of documents with another ``root`` that can be similar enough."""
    # of the first shingle that two documents share, all others that they share come later in both
    needed = LEAST_SIMILARITY / (1 + LEAST_SIMILARITY)
    small = shared.where(F.col("size") - F.col("place") >= 2 * needed * F.col("size") - 1e-6)
    small = small.withColumn("part", F.pmod(F.xxhash64("id"), "parts")).alias("small")
    large = shared.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("large")
    one, other = ({k: F.col(f"{side}.{k}") for k in ("id", "root", "size", "place", "shingle", "part", "bits")} for side in ("small", "large"))
    fits = F.least(one["size"] - one["place"], other["size"] - other["place"]) >= needed * (one["size"] + other["size"]) - 1e-6
    # documents that differ in too many bits differ in too many shingles
    differing = [F.bit_count(one["bits"][i].bitwiseXOR(other["bits"][i])) for i in range(PARITY_WORDS)]
    fits &= sum(differing[1:], differing[0]) <= (1 - 2 * needed) * (one["size"] + other["size"]) + 1e-6
    in_order = (one["size"] < other["size"]) | ((one["size"] == other["size"]) & (one["id"] < other["id"]))
    meets = (one["shingle"] == other["shingle"]) & (one["part"] == other["part"]) & (one["root"] != other["root"])
    chosen = F.pmod(F.xxhash64(one["id"], other["id"]), F.lit(one_in)) == 0
    pairs = small.join(large, meets & in_order & fits & chosen)
    return pairs.select(F.greatest(one["id"], other["id"]).alias("a"), F.least(one["id"], other["id"]).alias("b")).distinct()


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``class_id`` of every row: documents of a class are linked by copies and near copies.

    ``class_id`` is the smallest id of the class. Null texts count as empty, and all empty texts are copies of one
    another. Rows that share an id are one document. A row without an id has no class.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = documents.select(F.col(id_column).cast("long").alias("id"), text.alias("text"))
    rows = rows.where(F.col("id").isNotNull()).withColumn("copy", F.md5("text"))
    sketched = materialize(_sketched(rows), "sketches")
    firsts = sketched.groupBy("copy").agg(F.min("id").alias("first"), F.min("size").alias("size"), F.min("sketches").alias("sketches"))
    firsts = materialize(firsts, "distinct-texts")

    placed = firsts.select(F.col("first").alias("id"), "size", F.explode("sketches").alias("bucket")).distinct()
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = materialize(placed.join(shared, "bucket"), "buckets")
    candidates = members.select("id").distinct()
    hashed = materialize(_hashed_words(rows.join(candidates, "id", "left_semi")).dropDuplicates(["id"]), "hashed-words")

    # texts of too different sizes cannot be similar enough
    sizes_fit = F.least("size", "pivot_size") >= LEAST_SIMILARITY * F.greatest("size", "pivot_size") - 1e-6
    classes, tested, turn = None, None, 0

    def with_roots(rows: DataFrame) -> DataFrame:
        if classes is None:
            return rows.withColumn("root", F.col("id"))
        return rows.join(classes.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))

    def merged(pairs: DataFrame) -> DataFrame:
        found = materialize(_linked(pairs, hashed), "links")
        if classes is not None:
            found = found.unionByName(classes.select(F.col("node").alias("a"), F.col("root").alias("b")))
        return components(found)

    for n_pivots in PIVOTS:
        current = with_roots(members)
        turns = range(turn, turn + n_pivots)
        orders = {t: F.struct(F.xxhash64("id", F.lit(t)).alias("order"), "id", "size") for t in turns}
        speakers = current.groupBy("bucket", "root").agg(*[F.min(order).alias(f"one{t}") for t, order in orders.items()])
        pivots = speakers.groupBy("bucket").agg(*[F.min(f"one{t}").alias(f"pivot{t}") for t in turns])
        meetings = [
            F.struct(
                F.col(f"one{t}.id").alias("id"),
                F.col(f"one{t}.size").alias("size"),
                F.col(f"pivot{t}.id").alias("pivot"),
                F.col(f"pivot{t}.size").alias("pivot_size"),
            )
            for t in turns
        ]
        pairs = speakers.join(pivots, "bucket").select(F.explode(F.array(*meetings)).alias("pair")).select("pair.*")
        pairs = pairs.where("id != pivot").where(sizes_fit)
        if classes is None:  # most copies find their class through the pivot that they meet most often
            met = pairs.groupBy("id", "pivot").agg(F.count("*").alias("n"))
            pairs = met.groupBy("id").agg(F.max_by("pivot", F.struct("n", "pivot")).alias("pivot"))
        pairs = pairs.select(F.greatest("id", "pivot").alias("a"), F.least("id", "pivot").alias("b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "candidate-pairs")
        tested = pairs if tested is None else tested.unionByName(pairs)
        classes, turn = merged(pairs), turns.stop
    shared = materialize(_shared_shingles(with_roots(hashed)), "shared-shingles")
    for one_in in (EARLY_PAIRS, 1):  # a few of the pairs merge most classes, which spares the others between them
        pairs = _pairs_of_classes(with_roots(shared), one_in).join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "candidate-pairs")
        tested = tested.unionByName(pairs)
        classes = merged(pairs)

    known = sketched.select("id", "copy").join(firsts.select("copy", "first"), "copy")
    known = known.join(classes.withColumnRenamed("node", "first"), "first", "left")
    known = known.select(F.col("id").alias("doc_id"), F.coalesce("root", "first").alias("class_id"))
    missing = documents.where(F.col(id_column).isNull()).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("long").alias("class_id")
    )
    return known.unionByName(missing)

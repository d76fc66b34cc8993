"""Spelling variants: words of a corpus that differ by one letter from a much more frequent one.

All words form a trie, kept as a table of edges. A state says how far a word has been read (``own``, its letters so
far), which node of the trie it has reached (``node``) and that it used its one edit. States are joined with the edges
level by level: every state reads the next letter on both sides, and new ones start where two edges leave the same node
(a replaced letter) or where one side reads a letter alone (an inserted one). Where both sides end in a word, the two are
neighbours. Words that begin alike share their states, so the many words that pass a node cost no more than one.

An edit lies in the second half of a word or in the second half of the word read backwards. So words are entered in both
directions, and states start only where half of the shortest word has been read, where the trie has few branches.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.session import materialize

#: Longest words that walk the trie, one level a job; longer ones, hardly ever real words, are matched by hashes.
LONGEST_WALKED = 24
#: Distinct words that a task counts before it sends them on.
WORDS_AT_ONCE = 400_000
#: In front of words read forwards and backwards.
FORWARDS, BACKWARDS = ">", "<"
#: Basis and modulus of the hashes of long words.
BASIS, MODULUS = 0x9E3779B97F4A7C15, 2**61 - 1


def _letters() -> bytes:
    """For every Latin-1 character: itself in a word, A-Z in lower case, a space for anything else."""
    table = bytearray(b" " * 256)
    for code in (*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)):
        table[code] = code
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return bytes(table)


LETTERS = _letters()


def letters_only(text: str) -> bytes:
    """The text in Latin-1, one byte a code point: words in lower case, and spaces for what lies between them."""
    return text.encode("latin-1", "replace").translate(LETTERS)


def count_words(documents: DataFrame, text_column: str = "text", least_length: int = 1) -> DataFrame:
    """``word`` and ``n``: how often each run of Latin letters of ``least_length`` or more occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words = [(word.decode("latin-1"), n) for word, n in counts.items() if len(word) >= least_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in words], "string"), pa.array([n for _, n in words], "int64")], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    counts.update(letters_only(text.as_py()).split())
                if len(counts) >= WORDS_AT_ONCE:
                    yield counted()
        yield counted()

    found = documents.select(text_column).mapInArrow(run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _trie(words: DataFrame, first_level: int) -> DataFrame:
    """The edges of the trie below ``first_level``: letter, both nodes as written so far, and whether words end there."""
    both = F.array(F.concat(F.lit(FORWARDS), "word"), F.concat(F.lit(BACKWARDS), F.reverse("word")))
    entered = words.select(F.explode(both).alias("entered"))
    levels = F.explode(F.sequence(F.lit(first_level), F.length("entered") - 1)).alias("level")
    steps = entered.select("entered", levels).select(
        "level",
        F.substring("entered", F.lit(1), F.col("level")).alias("parent"),
        F.substring("entered", F.lit(1), F.col("level") + 1).alias("node"),
        (F.col("level") == F.length("entered") - 1).alias("ends"),
    )
    edges = steps.groupBy("level", "parent", "node").agg(F.max("ends").alias("ends"))
    above = entered.select(F.col("entered").alias("parent"), F.lit(True).alias("parent_ends"))
    edges = edges.join(above, "parent", "left").withColumn("parent_ends", F.coalesce("parent_ends", F.lit(False)))
    return edges.withColumn("letter", F.right("node", F.lit(1)))


def _walked_pairs(words: DataFrame, least_length: int) -> DataFrame:
    """Pairs of near words (``a`` and ``b``) of at most ``LONGEST_WALKED`` letters, found by walking the trie."""
    first_level = least_length // 2 + 1
    edges = materialize(_trie(words, first_level), "trie")
    last_level = edges.agg(F.max("level")).first()[0] or 0
    states, found = None, None
    for level in range(first_level, last_level + 1):
        here = edges.where(F.col("level") == level)
        one, other = here.alias("one"), here.alias("other")
        replaced = one.join(other, (F.col("one.parent") == F.col("other.parent")) & (F.col("one.letter") < F.col("other.letter")))
        replaced = replaced.select(
            F.col("one.node").alias("own"), F.col("other.node").alias("node"), (F.col("one.ends") & F.col("other.ends")).alias("near")
        )
        inserted = here.select(F.col("node").alias("own"), F.col("parent").alias("node"), (F.col("ends") & F.col("parent_ends")).alias("near"))
        reached = replaced.unionByName(inserted)
        if states is not None:
            own = here.select(F.col("parent").alias("own"), F.col("node").alias("next_own"), F.col("ends").alias("own_ends"), "letter")
            # the side that lacks the inserted letter is one level behind
            behind = edges.where(F.col("level").between(level - 1, level))
            nodes = behind.select(F.col("parent").alias("node"), F.col("node").alias("next_node"), "ends", "letter")
            read = states.select("own", "node").join(own, "own").join(nodes, ["node", "letter"])
            read = read.select(F.col("next_own").alias("own"), F.col("next_node").alias("node"), (F.col("own_ends") & F.col("ends")).alias("near"))
            # a letter inserted into a run of equal ones counts as the last of them, which has just been entered
            reached = reached.unionByName(read.where("own != concat(node, right(own, 1))"))
        states = materialize(reached, "states")
        near = states.where("near").select("own", "node")
        found = near if found is None else found.unionByName(near)
    if found is None:
        return words.select(F.col("word").alias("a"), F.col("word").alias("b")).limit(0)

    def word(entered: str) -> Column:
        written = F.expr(f"substring({entered}, 2)")
        return F.when(F.startswith(F.col(entered), F.lit(FORWARDS)), written).otherwise(F.reverse(written))

    return found.select(word("own").alias("a"), word("node").alias("b"))


def without_each(word: str) -> list[int]:
    """A hash of the word without its first letter, without its second and so on, and last that of the whole word."""
    behind, power = [0], 1
    for letter in reversed(word):
        behind.append((behind[-1] + ord(letter) * power) % MODULUS)
        power = power * BASIS % MODULUS
    behind.reverse()
    hashes, before, shift = [], 0, [1]
    for _ in word:
        shift.append(shift[-1] * BASIS % MODULUS)
    for place, letter in enumerate(word):
        left = len(word) - place - 1
        hashes.append((before * shift[left] + behind[place + 1]) % MODULUS)
        before = (before * BASIS + ord(letter)) % MODULUS
    return [*hashes, behind[0]]


def _long_pairs(words: DataFrame) -> DataFrame:
    """Pairs of near words of any length, by the hashes of what is left of a word without one of its letters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for word in batch.column(0).to_pylist():
                hashes = without_each(word)
                places = pa.array([*range(len(word)), None], "int64")
                columns = [pa.array([word] * len(hashes), "string"), places, pa.array(hashes, "int64")]
                yield pa.RecordBatch.from_arrays(columns, ["word", "place", "rest"])

    rests = materialize(words.select("word").mapInArrow(run, "word string, place long, rest long"), "long-words")
    one = rests.where("place is not null").withColumnRenamed("word", "a")
    other = rests.withColumnRenamed("word", "b")
    replaced = one.join(other, ["place", "rest"]).where("a < b").select("a", "b")
    inserted = one.join(other.where("place is null").drop("place"), "rest").select("a", "b")
    return replaced.unionByName(inserted).where(F.levenshtein("a", "b", 1) == 1)


def near_words(words: DataFrame, least_length: int) -> DataFrame:
    """``word`` and ``near``: every two of the distinct ``words`` that differ by one inserted, deleted or replaced letter.

    ``words`` has a column ``word`` of ``least_length`` letters or more. Each pair comes in both orders.
    """
    pairs = _walked_pairs(words.where(F.length("word") <= LONGEST_WALKED), least_length)
    pairs = pairs.unionByName(_long_pairs(words.where(F.length("word") >= LONGEST_WALKED))).distinct()
    there, back = F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near"))
    return pairs.select(F.explode(F.array(there, back)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where each word gets by following its form, the form of that, and so on.

    Each step doubles the distance; forms grow more frequent, so there is an end.
    """
    known = forms.select("word", F.col("form").alias("root"))
    while True:
        further = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        known = materialize(known.join(further, "root", "left"), "roots")
        if known.where("further is not null").isEmpty():
            return known.select("word", "root")
        known = known.select("word", F.coalesce("further", "root").alias("root"))


def spelling_variants(
    documents: DataFrame, text_column: str = "text", least_length: int = 6, least_count: int = 5, ratio: int = 5
) -> DataFrame:
    """Every frequent word of the texts with the word that it is a variant of.

    Words are runs of Latin letters, A-Z in lower case, of ``least_length`` letters or more and at least ``least_count``
    occurrences. ``form`` is the most frequent word one letter away (of several, the first in code-point order), if it
    is at least ``ratio`` times as frequent; ``root`` is the last word reached by following forms, or the word itself.
    ``n`` and ``form_n`` count occurrences, ``n_near`` the words one letter away. Null and empty texts have no words,
    repeated rows count again, other columns play no part, and a table without words gives no rows.
    """
    counted = count_words(documents, text_column, least_length).where(F.col("n") >= least_count)
    words = materialize(counted, "words")
    near = near_words(words.select("word"), least_length)
    near = near.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near"))).alias("best")
    )
    form_n = -F.col("best.minus_n")
    is_form = form_n >= ratio * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, form_n).alias("form_n"),
    )
    judged = materialize(judged, "forms")
    roots = _roots(judged.where("form is not null"))
    found = judged.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Joins texts that differ by at most two inserted, deleted or replaced characters, without comparing all pairs.

A known text is cut into three segments. Two edits touch at most two of them, so a text that is near holds the third
unchanged, at a place that differs by at most two. Both sides become rows with a key for each such segment, three for a
known text and at most nineteen for an asked one whatever its length, and an equality join finds all candidates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2
SEGMENTS = MOST_EDITS + 1


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """Start (from 0) and size of segment ``i`` of a text with ``length`` characters; sizes differ by at most one."""
    sizes = [F.floor((length + j) / SEGMENTS).cast("int") for j in range(i + 1)]
    return sum(sizes[:i], F.lit(0)), sizes[i]


def _key(length: Column, i: int, segment: Column) -> Column:
    return F.struct(length.alias("length"), F.lit(i).alias("segment"), segment.alias("text"))


def known_keys(text: Column) -> Column:
    """The three segments of a text, each with the text's length and its own number."""
    length, keys = F.length(text), []
    for i in range(SEGMENTS):
        start, size = _segment(length, i)
        keys.append(_key(length, i, F.substring(text, start + 1, size)))
    return F.array(*keys)


def asked_keys(text: Column) -> Column:
    """Every segment that a known text within two edits of ``text`` can share with it.

    If the edits before segment i are as many as its number or more, a later segment is unchanged as well and finds the
    pair. So segment i only has to be looked for at a shift of up to i from the start, and likewise from the end.
    """
    length, keys = F.length(text), []
    for longer in range(-MOST_EDITS, MOST_EDITS + 1):
        other = length - longer
        for i in range(SEGMENTS):
            start, size = _segment(other, i)
            rest = MOST_EDITS - i
            for shift in range(max(-i, longer - rest), min(i, longer + rest) + 1):
                inside = (other > 0) & (start + shift >= 0) & (start + shift + size <= length)
                keys.append(F.when(inside, _key(other, i, F.substring(text, start + shift + 1, size))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def near_texts(asked: DataFrame, known: DataFrame, asked_text: str, known_text: str, on: Sequence[str] = ()) -> DataFrame:
    """All pairs of rows with equal ``on`` columns whose texts are at most two edits apart, each once, with ``edits``.

    Other column names must differ between both sides. Null and empty texts are near to nothing; repeated rows count once.
    """
    left = asked.where(F.length(asked_text) > 0).withColumn("_key", F.explode(asked_keys(F.col(asked_text))))
    right = known.where(F.length(known_text) > 0).withColumn("_key", F.explode(known_keys(F.col(known_text))))
    pairs = left.join(right, [*on, "_key"]).drop("_key")
    return pairs.withColumn("edits", F.levenshtein(asked_text, known_text, MOST_EDITS)).where("edits >= 0").distinct()

"""Quality rules as a short-circuit cascade of column expressions.

Counts over the words of a text are taken once per document. The rules are then asked one after the other, and the
first that rejects ends the matter. Their order comes from a sample: rules that reject many documents for little time
go first. The order never changes which documents are kept.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospectlens.llm.samples import bounded_sample
from prospectlens.session import materialize

#: White space between words: space, tab, newline, vertical tab, form feed and carriage return.
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Columns that carry steps of the counts; their names are out of the way of a table's own.
WORDS, GRAMS, SORTED = "__rule_words", "__rule_grams", "__rule_sorted"


def with_counts(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add the counts of ``COUNTS`` over every whole text; a null text has no words.

    Repeated three-word windows are found by sorting them by a 64-bit hash of their words and then by position, so equal
    windows end up next to each other. That takes n log n steps for n words.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = documents.withColumn(WORDS, words).withColumns(
        {
            "n_words": F.size(WORDS).cast("long"),
            "word_chars": F.char_length(F.array_join(WORDS, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "__rule_lines": lines,
            GRAMS: F.transform(
                F.slice(WORDS, 1, F.greatest(F.size(WORDS) - 2, F.lit(0))),
                lambda word, i: F.xxhash64(word, F.get(WORDS, i + 1), F.get(WORDS, i + 2)),
            ),
        }
    )
    repeats = F.size(F.array_distinct(GRAMS)) < F.size(GRAMS)
    placed = F.transform(GRAMS, lambda gram, i: F.struct(gram.alias("gram"), i.alias("place")))
    nothing = F.array().cast("array<struct<gram:bigint,place:int>>")
    counted = counted.withColumn(SORTED, F.when(repeats, F.sort_array(placed)).otherwise(nothing))

    def same(one: Column, i: Column) -> Column:
        return F.coalesce(one["gram"] == F.get(SORTED, i)["gram"], F.lit(False))

    again = F.filter(SORTED, lambda one, i: same(one, i + 1) | same(one, i - 1))
    covered = F.flatten(F.transform(again, lambda one: F.array(*[one["place"] + k for k in range(3)])))
    return counted.withColumns(
        {
            "n_dup_lines": (F.size("__rule_lines") - F.size(F.array_distinct("__rule_lines"))).cast("long"),
            "n_repeat_words": F.size(F.array_distinct(covered)).cast("long"),
        }
    ).drop(WORDS, GRAMS, SORTED, "__rule_lines")


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def quality_rules(text_column: str = "text") -> dict[str, Column]:
    """What else rejects a document, by name."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    capitals, small = F.regexp_count(text, F.lit(r"\p{Lu}")), F.regexp_count(text, F.lit(r"\p{Ll}"))
    return {
        "word length": (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 15 * F.col("n_words")),
        "symbols": 5 * F.col("n_symbols") > F.col("n_words"),
        "repeated lines": 2 * F.col("n_dup_lines") > F.size(F.split(text, "\n")),
        "capitals": capitals > small,
        "no letters": ~text.rlike(r"\p{L}{3}"),
    }


def cascade_order(
    documents: DataFrame, rules: dict[str, Column], size: int = 2000, id_column: str = "doc_id", text_column: str = "text"
) -> list[str]:
    """The names of ``rules``, those with most rejections per second first, as measured on ``size`` documents at most.

    The sample is stored before its words are counted, so that no others are.
    """
    sample = materialize(bounded_sample(documents, size, id_column), "rule-sample")
    sample = materialize(with_counts(sample, text_column), "rule-sample-counts")

    def timed(condition: Column) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - began, rejected

    timed(F.lit(False))
    idle, _ = timed(F.lit(False))
    worth = {}
    for name, condition in rules.items():
        seconds, rejected = timed(condition)
        worth[name] = rejected / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: -worth[name])


def judge(documents: DataFrame, rules: dict[str, Column] | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Add the counts, ``base_failed`` and ``kept``: no base failure, and no rule of the cascade rejects the document."""
    counted = with_counts(documents, text_column)
    rules = quality_rules(text_column) if rules is None else rules
    rejected = F.col("base_failed")
    for name in cascade_order(documents, rules, id_column=id_column, text_column=text_column):
        rejected = rejected | F.coalesce(rules[name], F.lit(False))
    # A filter on a column that is not deterministic stays above it; else the optimiser would repeat all steps of the
    # counts within the filter, once for each time that they are used.
    here = F.monotonically_increasing_id() >= 0
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", here & ~rejected)

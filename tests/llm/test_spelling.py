"""Spelling variants against a comparison of all pairs; all words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from prospectlens.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts: list[str | None]) -> set[tuple]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for text in texts for w in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        if best and counts[best] >= 5 * counts[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_words() -> list[str]:
    """Words over three letters, so that many are near one another, some of them long and with long runs."""
    chance = random.Random(5)
    words = ["".join(chance.choice("abÉ") for _ in range(chance.randrange(6, 10))) for _ in range(150)]
    words += ["a" * n for n in (6, 7, 8, 23, 24, 25, 26)] + ["a" * 12 + "b" + "a" * 12, "b" + "a" * 24, "a" * 23 + "c"]
    return words + ["x" * 3000, "x" * 1500 + "y" + "x" * 1499, "x" * 2999]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    chance = random.Random(6)
    words = made_up_words()
    texts = [None, "", " 12, ", "short"]
    for word in words:
        texts += [f"{word.capitalize()}, {word}-{word}\n{word}1{word}"] * chance.choice([1, 1, 5, 6, 30])
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    found = {tuple(row) for row in spelling.spelling_variants(documents).collect()}
    assert found == brute_force(texts)
    assert any(row[2] != row[1] and row[1] for row in found), "no chain of forms was tested"


def test_tables_without_words(spark):
    empty = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(empty).collect() == []
    assert spelling.spelling_variants(spark.createDataFrame([("",), (None,)], "text string")).collect() == []


@pytest.mark.parametrize("word", ["a", "banana", "éa" * 30])
def test_hashes_without_each_letter(word):
    hashes = spelling.without_each(word)
    assert len(hashes) == len(word) + 1
    for place in range(len(word)):
        assert hashes[place] == spelling.without_each(word[:place] + word[place + 1 :])[-1]

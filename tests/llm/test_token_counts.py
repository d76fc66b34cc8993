"""Token counts of prefixes against encoding every prefix anew; all texts are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from prospectlens.llm import token_counts

TEXTS = [
    "Hello world's we're 'RE they'll ''re 12 x3!!",
    "a<|endoftext|>b !!<|endoftext|>!! <|startoftext|><|endoftext|> <|endof",
    "Été café!! ΟΔΟΣ straße\n\nÿ ",
    "\ra b\r\nc\x1c a",
    "日本語テキスト😀😂😂😂😂😂😂 สวัสดีครับ",
    "a" * 300 + "!" * 50 + "ana" * 40,
    "banana, bandana... unbelievable;internationalisation",
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


@pytest.fixture(scope="module")
def count(tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("text", TEXTS)
def test_every_prefix_counts_as_if_encoded_alone(tokenizer_path, count, text):
    found = token_counts.prefix_counter(tokenizer_path).counts(text)
    assert found.tolist() == [count(text[:n]) for n in range(len(text) + 1)]


def test_a_cut_before_an_accent_counts_as_one_behind_it(tokenizer_path, count):
    text = "café été"
    found = token_counts.prefix_counter(tokenizer_path).counts(text)
    assert found[4] == found[5] == count(text[:5])
    assert found[-1] == count(text)


def test_tables_with_odd_rows(spark, tokenizer_path, count):
    texts = [None, "", " ", "word " * 5000, "a", "a", *TEXTS]
    rows = [(i, text, "own") for i, text in enumerate(texts)] + [(None, "no id", None), (3, "a", "own")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, token_counts string")
    found = token_counts.with_token_counts(documents, tokenizer_path)
    assert found.columns == ["doc_id", "text", "token_counts"]
    found = found.select("text", token_counts.total_tokens("token_counts").alias("n")).collect()
    assert len(found) == len(rows)
    assert all(row.n == count(row.text or "") for row in found)
    assert token_counts.with_token_counts(documents.limit(0), tokenizer_path).count() == 0


def test_budgets_and_passages(spark, tokenizer_path, count):
    text = TEXTS[0]
    counted = token_counts.with_token_counts(spark.createDataFrame([(text,)], "text string"), tokenizer_path)
    budgets = [0, 1, 5, 1000]
    columns = [token_counts.longest_prefix("token_counts", n).alias(f"b{n}") for n in budgets]
    row = counted.select(*columns, token_counts.tokens_between("token_counts", 6, F.lit(11)).alias("passage")).first()
    for n in budgets:
        assert row[f"b{n}"] == max(k for k in range(len(text) + 1) if count(text[:k]) <= n)
    assert row.passage == count(text[:11]) - count(text[:6])

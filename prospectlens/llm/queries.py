"""The operators applied to whole tables: each function takes a session and the folder of the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens.llm import byte_pairs, grades, near_duplicates, neighbours, packing, pseudonyms, rules, secrets, token_counts, token_files, warc
from prospectlens.plans.scored import table_path
from prospectlens.session import run_folder

#: Most bytes of a payload that is stored again rather than referred to, plus one.
LEAST_SHARED_BYTES = 1000
#: Least probability of the highest grade for a document to be kept.
LEAST_TOP_GRADE = 0.5
#: Tokens that a model reads at once.
CONTEXT_TOKENS = 2048


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of at most 2048 tokens."""
    path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.pack_texts(_table(spark, data_dir, "documents"), path, end_id=1)
    length, checksum = F.octet_length("ids").cast("long") / 4, F.crc32("ids")
    return pieces.select(
        "doc_id",
        "start",
        length.cast("long").alias("length"),
        checksum.alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in the token files of the corpus, as read back from them."""
    path = _tokenizer("byte_bpe_50k.json", tokenizer_dir)
    folder = run_folder(spark, "token-files")
    files = token_files.write_token_files(_table(spark, data_dir, "documents"), path, end_id=2, folder=folder)
    return token_files.read_token_files(files)


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record of every page in the archives written from the page table, as read back from them."""
    folder = run_folder(spark, "archives")
    archives = warc.write_archives(_table(spark, data_dir, "pages"), folder, LEAST_SHARED_BYTES)
    return warc.read_archives(archives)


def byte_pair_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes that they decode to."""
    path = _tokenizer("byte_bpe_50k.tiktoken", tokenizer_dir)
    coded = byte_pairs.encode_and_decode(_table(spark, data_dir, "documents"), path)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: counts by pattern, and where they stand."""
    documents = _table(spark, data_dir, "documents")
    found = documents.select("doc_id", secrets.secret_spans(F.col("text"), secrets.train_models(documents)).alias("spans"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    base = F.filter("spans", lambda s: s.kind != "random")
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def grade_model(spark: SparkSession, data_dir: str, documents: DataFrame | None = None) -> grades.GradeModel:
    """The model of document grades, fitted on rated documents: of all documents, or of those given."""
    documents = documents if documents is not None else _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels")
    grade = grades.grade_of_labels(F.col("quality"), F.col("toxic")).alias("grade")
    return grades.train_grades(documents.select("doc_id", "text").join(labels.select("doc_id", grade), "doc_id"), n_grades=3)


def document_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, the probability of the highest grade, and whether it is kept for training."""
    documents = _table(spark, data_dir, "documents")
    model = grade_model(spark, data_dir, documents)
    graded = documents.select("doc_id", model.predict(F.col("text")).alias("grade"))
    return graded.select(
        "doc_id",
        F.col("grade.expected").alias("expected_grade"),
        F.col("grade.top").alias("top_grade_probability"),
        (F.col("grade.top") >= LEAST_TOP_GRADE).alias("kept"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over the words of every document, and whether the quality rules keep it."""
    judged = rules.judge(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", *rules.COUNTS, "base_failed", "kept")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector id, the 20 other vectors with the largest inner product."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of copies and near copies that every document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def pseudonymous_documents(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """Every document with pseudonyms in place of its personal data. ``key`` should be a secret of the owner."""
    changed = pseudonyms.pseudonymised(F.col("text"), key)
    documents = _table(spark, data_dir, "documents").select("doc_id", changed.alias("made"))
    return documents.select("doc_id", "made.text", "made.n_values")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a model's context."""
    path = _tokenizer("word_bpe_49k.json", tokenizer_dir)
    counted = token_counts.with_token_counts(_table(spark, data_dir, "documents").select("doc_id", "text"), path)
    n_tokens = token_counts.total_tokens("token_counts").cast("long")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )

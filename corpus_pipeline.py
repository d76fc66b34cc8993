"""From landed documents to packed training sequences: grade, filter, deduplicate, mask secrets, pack.

Each stage takes the session, the documents that the stage before it kept and the folder of the landed tables. Every
stage but the last returns documents with the columns that it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospectlens.llm import near_duplicates, packing, queries, rules, secrets
from prospectlens.session import materialize

#: The end-of-text id of the vocabulary that the sequences are written in.
END_OF_TEXT = 50256


def keep_good_grades(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are unlikely to have the highest grade: low quality or toxic."""
    model = queries.grade_model(spark, data_dir, documents)
    return documents.where(model.predict(F.col("text"))["top"] >= queries.LEAST_TOP_GRADE)


def keep_by_rules(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    rows = documents.select("doc_id", "text", F.struct("*").alias("__row"))
    return rules.judge(rows).where("kept").select("__row.*")


def keep_one_of_each_class(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of copies and near copies; those without an id stay."""
    classes = near_duplicates.near_duplicates(documents)
    kept = classes.where("doc_id = class_id").select("doc_id").distinct()
    one_each = documents.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return one_each.unionByName(documents.where("doc_id IS NULL"))


def mask_secrets(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts, and bring their length up to date."""
    hidden = documents.withColumn("text", secrets.masked(F.col("text"), secrets.train_models(documents)))
    return hidden.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in documents.columns else hidden


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the texts and pack them into training sequences; a row per piece, with its ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_texts(documents, path, END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good_grades),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_each_class),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written before the next one reads it."""
    rows = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        rows = materialize(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows

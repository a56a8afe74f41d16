"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.exact_dedup import deduplicated, exact_groups
from ledgerlake.llm.near_dedup import near_groups
from ledgerlake.llm.packing import TOKENIZER_FILE, pack, token_pieces
from ledgerlake.llm.passages import shared_passages, without_passages
from ledgerlake.llm.toxicity import fit_severity, grade_documents
from ledgerlake.session import new_run_root


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose expected severity is below the threshold; those without text
    stay, and so do repeated rows."""
    model = fit_severity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    # Packed, so that no column of the documents takes the name of a grade.
    packed = docs.select(F.struct("*").alias("document"), "doc_id", "text")
    return grade_documents(packed, model).where(~F.col("toxic")).select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return deduplicated(docs, exact_groups(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The smallest document of each group of near copies."""
    kept = near_groups(docs).where("group_id = doc_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that smaller documents have too."""
    cut = without_passages(docs, shared_passages(docs))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result lies in the shared folder."""
    root = new_run_root(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs

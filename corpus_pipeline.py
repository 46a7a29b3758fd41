"""A text corpus from raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Results are written as Parquet to the shared checkpoint
folder and read again, so that a stage does not depend on executors that ran earlier ones.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.llm import jaccard_join, packing, quality_rules, secret_scan, storage, toxicity


#: Number of each row's own, which tells rows apart that share an id or have none.
ROW = "_row"


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def civil(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not toxic, with their rows numbered for the next stage."""
    kept = toxicity.keep_civil(docs, toxicity.fit_on(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return kept.withColumn(ROW, F.monotonically_increasing_id())


def distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_row_of_similar(docs, ROW)


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with their secrets blanked out."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place of every piece of the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("toxicity", civil),
    ("near duplicates", distinct),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents table."""
    storage.ready(spark)
    to = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{to}/{number}")
        docs = spark.read.parquet(f"{to}/{number}")
    return docs

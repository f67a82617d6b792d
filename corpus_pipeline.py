"""From raw documents to packed training sequences.

Poor documents go first by a learned score, then by rules; of near duplicates one
stays; what is left is cut into sequences of equal length. Each stage takes the
documents that the one before kept, from Parquet files in the shared folder that
``spark.checkpoint.dir`` names, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import packing, quality_model, quality_rules, queries, simhash


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, doesn't reject."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    model = quality_model.train(docs, labels.filter(~queries.held_out()))
    return quality_model.score(docs, model, score_col="_score").filter(F.col("_score") >= 0.3).drop("_score")


def well_formed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    # The row is set aside whole, so that no column of it can clash with the verdict's.
    whole = docs.select(F.struct("*").alias("row"), "text")
    return quality_rules.judge(whole).filter("kept").select("row.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents, with their token ids, in sequences of 4096 tokens."""
    return packing.pack(docs, queries.tokenizer("word_bpe_49k.json").decode(), end_id=2, capacity=4096)


STAGES = [
    ("quality classifier", good_documents),
    ("quality rules", well_formed_documents),
    ("near duplicates", distinct_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    shared = spark.sparkContext.getCheckpointDir()
    if shared is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    own = f"{shared}/corpus-{uuid.uuid4()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{own}/{number}")
        docs = spark.read.parquet(f"{own}/{number}")
    return docs

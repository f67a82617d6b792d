"""Jobs over a folder of text tables: each applies one operator of this
package to a whole table and returns one row per document, page or match.

Tables are Parquet datasets named ``<table>.parquet``. Tokenizer files are
read from ``tokenizers``, by default the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.positions import number_rows
from larder.llm import (
    byte_bpe,
    language,
    main_text,
    mixing,
    nearest,
    packing,
    quality_model,
    quality_rules,
    simhash,
    token_counts,
    url_filter,
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def held_out() -> Column:
    """True for the fifth of documents, by a checksum of their id, that no model
    learns from, so that its quality can be measured on them."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: every document encoded
    to byte-level BPE ids and decoded again, with a digest of both. Equal
    digests over time show that neither the texts nor the encoding changed.
    A null text counts as empty."""
    ranks = tokenizer("byte_bpe_50k.tiktoken", tokenizers)
    encoded = byte_bpe.encode(_table(spark, folder, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        "ids",
    )
    return byte_bpe.decode(encoded, ranks).withColumn("decoded", F.sha2("decoded", 256)).withColumnRenamed(
        "decoded", "decoded_sha256"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: the SimHash of every document in
    hexadecimal digits, and the smallest id among its near duplicates."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 2048
) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit``: the size of every document, and
    whether it has more than ``limit`` tokens, the context of a small model."""
    counts = token_counts.count_tokens(
        _table(spark, folder, "documents"), tokenizer("word_bpe_49k.json", tokenizers).decode()
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_by_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, the statistics that the rules use, ``base_failed`` and ``kept``
    for every document."""
    return quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(f"stats.{name}" for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
        "base_failed",
        "kept",
    )


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens: ``doc_id,
    start, length, ids_crc32, doc_tokens, sequence_id, offset``. The checksum
    stands for the piece's ids; id 2 ends a document."""
    pieces = packing.pack(
        _table(spark, folder, "documents"), tokenizer("word_bpe_49k.json", tokenizers).decode(), end_id=2
    )
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


# Host, path and verdict of the rules that crawled pages are judged by.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, host, path, rule, verdict``: whether each page's URL may be
    used, and by which of :data:`URL_RULES`. URLs that no rule fits are allowed."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge(_table(spark, folder, "pages"), rules).drop("url")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, url, text, n_chars``: the article of every crawled page."""
    return main_text.extract(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ten nearest vectors of every
    hundredth one, to watch how crowded the embedding space is."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, accepted``: the language of every
    document, by a model trained on the given languages of the others."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.filter(~held_out()))
    chosen = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return language.predict(chosen, model)


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely every document is of
    good quality, by a model trained on labels of the others. From 0.3 on a
    document is worth keeping."""
    docs = _table(spark, folder, "documents")
    model = quality_model.train(docs, _table(spark, folder, "labels").filter(~held_out()))
    chosen = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "text")
    return (
        quality_model.score(chosen, model)
        .drop("text")
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
    )


# Weights of the sources in a training mix, in turn.
SOURCE_WEIGHTS = (5, 2, 1)
# Words of the mix for each word of the corpus.
MIX_SHARE = 1.5


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken, copies``: how many words a training
    mix takes of every document. Sources are weighted by :data:`SOURCE_WEIGHTS` in the order
    of their names, and none is taken more than twice."""
    sizes = mixing.word_sizes(_table(spark, folder, "documents")).checkpoint()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("docs"))
    placed = number_rows(sources.withColumn("unnamed", F.col("source").isNull()), ["unnamed", "source"])
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    weighted = placed.withColumn("weight", weights[(F.col("position") - 1) % len(SOURCE_WEIGHTS)]).checkpoint()
    total = weighted.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = mixing.share_out(weighted, MIX_SHARE * total).withColumnRenamed("size", "source_size")
    return mixing.mix(sizes, targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )

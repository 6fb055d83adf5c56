"""Corpus queries over one folder of tables.

Each function takes the session and a folder that holds ``documents.parquet``
and the other corpus tables, runs one operator over the whole table, and
returns one row for each document, piece or neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm import (
    collocations,
    context_mixing,
    graph_search,
    huffman,
    language_profiles,
    mixing,
    near_duplicates,
    packing,
    personal_data,
    perspectives,
    quality,
    source_divergence,
)
from cabmeter.llm.tokens import tokenizer_data
from cabmeter.plans.tables import table_path
from cabmeter.plans.workspace import run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack_documents(documents(spark, folder), tokenizer_data())


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the weighted mix of sources takes from each document."""
    mix = mixing.mix_sources(documents(spark, folder))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as compressed token ids and check what the files give back."""
    path = run_folder(spark, "token-files")
    huffman.write_token_files(documents(spark, folder), path, tokenizer_data(), end_id=2)
    return huffman.read_token_files(spark, path, checksums=True)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(table_path(folder, "labels"))
    scores = quality.score_quality(documents(spark, folder), labels.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Component of near-identical documents that each document belongs to."""
    groups = near_duplicates.near_duplicates(documents(spark, folder))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and digests of the personal data in each document."""
    found = personal_data.find_personal_data(documents(spark, folder))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as chat training text, once for each participant."""
    return perspectives.rotate_perspectives(spark.read.parquet(table_path(folder, "conversations")))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, learned from nine tenths of them."""
    held_out = "crc32(cast(cast(doc_id AS string) AS binary)) % 10 = 0"
    return context_mixing.score_texts(documents(spark, folder), held_out)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return graph_search.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    profiles = language_profiles.learn_profiles(docs.where(~held_out))
    return language_profiles.identify_languages(docs, profiles).withColumn("held_out", held_out).select("doc_id", "held_out", "lang_pred", "score")


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How each source's words differ from those of its language and of other sources."""
    return source_divergence.source_divergence(documents(spark, folder))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most firmly."""
    return collocations.collocations(documents(spark, folder))

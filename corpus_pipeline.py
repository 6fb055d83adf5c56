"""Turn a folder of raw documents into packed training sequences.

Stages, each over all that the one before it kept: low-quality documents go;
one document of each near-duplicate group stays; personal data is masked; the
sources are mixed to their target weights, by repeating or leaving out whole
documents; and what remains is packed into sequences.

``run(spark, folder)`` applies them to ``documents.parquet`` in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmeter.llm.mixing import mix_sources
from cabmeter.llm.near_duplicates import near_duplicates
from cabmeter.llm.packing import pack_documents
from cabmeter.llm.personal_data import mask_personal_data
from cabmeter.llm.quality import score_quality
from cabmeter.llm.storage import stored
from cabmeter.llm.tokens import tokenizer_data


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model does not reject.

    Rows that share an id, or have none, go only if all of them are rejected.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scores = score_quality(docs, labels).groupBy(F.col("doc_id").alias("id")).agg(F.max("predicted").alias("good"))
    rejected = stored(scores.where("good = 0").select("id"), "rejected")
    return docs.alias("d").join(rejected.alias("r"), F.col("d.doc_id").eqNullSafe(F.col("r.id")), "left_anti")


def keep_different(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest document of each near-duplicate group, by runs of five words.

    Where rows share an id, or have none, each of their different texts stays once.
    """
    groups = stored(near_duplicates(docs, width=5), "duplicate-groups")
    # Stored, the few ids that go are known to be few, and no text moves to meet them.
    others = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "duplicates")
    kept = docs.join(others, "doc_id", "left_anti").select(docs.columns).alias("d")
    unclear = stored(groups.groupBy(F.col("doc_id").alias("id")).count().where("count > 1 or id is null").select("id"), "repeated-ids").alias("u")
    if unclear.isEmpty():
        return kept
    same = F.col("d.doc_id").eqNullSafe(F.col("u.id"))
    return kept.join(unclear, same, "left_anti").unionByName(kept.join(unclear, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def mask_private(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with personal data replaced by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources takes it.

    Rows of a source that share an id, or have none, share their copies about evenly.
    """
    taken = mix_sources(docs).groupBy(F.col("source").alias("s"), F.col("doc_id").alias("id")).agg(F.sum("copies").alias("copies"), F.count("*").alias("n_rows"))
    own = F.expr("t.copies div t.n_rows + if(pmod(xxhash64(d.text), t.n_rows) < t.copies % t.n_rows, 1, 0)")
    same = F.col("d.doc_id").eqNullSafe(F.col("t.id")) & F.col("d.source").eqNullSafe(F.col("t.s"))
    both = docs.alias("d").join(taken.where("copies > 0").alias("t"), same)
    return both.select("d.*", F.explode(F.array_repeat(F.lit(1), own.cast("int"))).alias("_copy")).drop("_copy")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of all documents in sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_data())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_different),
    ("personal data", mask_private),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages, each written and read again before the next."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

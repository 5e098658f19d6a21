"""Prepare a corpus of documents for training: from raw texts to token ids.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it kept and returns those it keeps, with the same columns; the last one
returns token ids instead of texts. ``run`` writes every step's result as
Parquet in the session's shared work folder and reads it again, so a lost
executor costs one step at most.

    from corpus_pipeline import run
    tokens = run(spark, "/data/corpus")
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontamination, jobs, quality, secrets, simhash
from ledgerline.operators.components import join_apart
from ledgerline.workspace import work_folder


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier takes for bad ones; null and empty texts are scored like any other."""
    model = jobs.fit_quality(docs, jobs.read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.QUALITY_LEVEL)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id.

    A document is known by its id and text, so rows that repeat both count as
    copies, and different texts under one id, or without one, do not.
    """
    key = F.struct(F.col("doc_id"), F.xxhash64("text"))
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"), "text")
    first = simhash.near_duplicates(rows, id_column="key").select(F.col("component_id").alias("key")).distinct()
    return join_apart(rows.drop("text"), first, "key").dropDuplicates(["key"]).select("row.*")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text, as it is or slightly changed."""
    found = decontamination.benchmark_passages(F.col("text"), jobs.read_table(spark, sf_dir, "benchmark"))
    return docs.where(F.size(found) == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by their kind, and bring the stated length up to date."""
    masked = docs.withColumn("text", secrets.masked(F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text again; a null text has no tokens."""
    coded = bpe.round_trip(F.col("text"), jobs.default_tokenizer())
    same = F.col("coded.decoded") == F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "lang", "source", "text", coded.alias("coded")).select(
        "doc_id", "lang", "source", "coded.ids", F.size("coded.ids").alias("n_tokens"), same.alias("restored")
    )


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("secrets", mask_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``sf_dir``; returns the last stage's rows."""
    folder = work_folder(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

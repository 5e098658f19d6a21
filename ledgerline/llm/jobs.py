"""The operators run over a folder of tables: ``(spark, folder) -> DataFrame``.

Each function covers its whole table. ``folder`` holds Parquet tables named
``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels`` and
``conversations``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe,
    clustering,
    decontamination,
    language_id,
    licences,
    packing,
    quality,
    secrets,
    simhash,
    topk,
    toxicity,
    warc,
)
from ledgerline.llm.samples import held_out
from ledgerline.workspace import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def default_tokenizer(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~held_out(F.col("doc_id"))))
    found = docs.select("doc_id", language_id.language(F.col("text"), model, spark).alias("found"))
    return found.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most 4 bits, over 4-word shingles."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), words_per_shingle=4, max_distance=4)
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and give digests of both."""
    file = tokenizer_file or default_tokenizer()
    docs = read_table(spark, folder, "documents")
    coded = docs.select("doc_id", bpe.round_trip(F.col("text"), file).alias("coded"))
    return coded.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("coded.ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("coded.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find the secrets in every document."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", secrets.secret_spans(F.col("text")).alias("found"))
    is_base = lambda s: s["kind"].isin(*secrets.BASE_KINDS)
    written = lambda spans: F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    )
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *[count(kind) for kind in secrets.BASE_KINDS],
        F.sha2(written(F.filter("found", is_base)).cast("binary"), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every fiftieth embedding among all others, by exact integer inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", topk.integer_vector(F.col("embedding")).alias("vector")
    )
    return topk.top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page in WARC files, read the archives back, and describe each record."""
    archive = work_folder(spark, "archives")
    index = warc.write_archives(read_table(spark, folder, "pages"), archive)
    records = warc.read_records(index, archive)
    return records.select(
        "page_id",
        F.coalesce(F.octet_length("payload").cast("long"), "stated_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "stated_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of every document, learning from the documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_LEVEL).cast("int"))


#: Documents scoring less are taken for bad ones.
QUALITY_LEVEL = 0.7
#: Documents scoring at least this are taken for toxic.
TOXICITY_LEVEL = 0.3


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    learnt = ~held_out(F.col("doc_id"))
    return quality.fit(docs.where(learnt), labels.where(learnt))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document, learning from the labels of documents that are not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    model = toxicity.fit(docs, labels)
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        toxicity.toxicity(F.col("text"), model, spark).alias("found"),
    )
    return scored.select(
        "doc_id",
        "held_out",
        F.col("found.score").alias("score"),
        (F.col("found.score") >= TOXICITY_LEVEL).cast("int").alias("predicted"),
        F.transform("found.evidence", lambda e: e["doc_id"]).alias("nearest_examples"),
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each benchmark text that a document holds, as it is or slightly changed."""
    docs = read_table(spark, folder, "documents")
    found = decontamination.benchmark_passages(F.col("text"), read_table(spark, folder, "benchmark"))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def licensed_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each paragraph of a document that states a licence."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = licences.licence_statements(F.col("text"), licences.fit(docs))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack the tokens of every document, each followed by token 1, into sequences of at most 4096."""
    file = tokenizer_file or default_tokenizer("word_bpe_49k.json")
    docs = read_table(spark, folder, "documents")
    pieces = docs.select("doc_id", F.explode(packing.token_pieces(F.col("text"), file, end=1, capacity=4096)).alias("p"))
    described = pieces.select("doc_id", "p.piece", "p.start", "p.length", F.crc32("p.ids").alias("ids_crc32"))
    return packing.pack(described, capacity=4096).select(
        "item.doc_id", "item.piece", "item.start", F.col("item.length").cast("long").alias("length"), "item.ids_crc32",
        "sequence_id", "offset",
    )


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the embeddings of 64 components, as integers, around 40 centroids that move 5 times."""
    embedding = F.col("embedding")
    vectors = read_table(spark, folder, "embeddings").where(F.size(embedding) == 64)
    vectors = vectors.select("vec_id", topk.integer_vector(embedding).alias("vector"))
    found, centroids = clustering.cluster(vectors, k=40, rounds=5, seed=2)
    written = [(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())]
    digests = spark.createDataFrame(written, "cluster int, written string").select(
        "cluster", F.sha2(F.col("written").cast("binary"), 256).alias("centroid_sha256")
    )
    return clustering.with_inertia(found).join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )

"""The operators applied to a folder of tables (``documents``, ``labels``,
``benchmark``, ``pages``, ``conversations``), each a function of (spark, folder)."""

from __future__ import annotations

import os
from hashlib import sha256
from zlib import crc32

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm.chat import format_conversations
from jobsieve.llm.decontamination import leaked_items
from jobsieve.llm.fingerprints import near_fingerprints
from jobsieve.llm.licenses import scan_licenses
from jobsieve.llm.mixing import mix_sources
from jobsieve.llm.near_duplicates import near_duplicates
from jobsieve.llm.page_text import main_text, train_labeller
from jobsieve.llm.quality_model import quality_score, train_quality
from jobsieve.llm.quality_rules import passes, rule_ledger
from jobsieve.llm.staging import new_folder, staged
from jobsieve.llm.token_files import map_token_files, write_token_files
from jobsieve.llm.tokens import count_tokens
from jobsieve.llm.vector_clusters import cluster_vectors
from jobsieve.llm.vector_codes import encode_vectors

GOOD_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    counted = count_tokens(table(spark, folder, "documents"), byte_tokenizer())
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and return, from the files, where each
    document stands and a checksum of its ids."""
    return document_tokens(spark, table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` in the shared folder, read back per document."""
    out = new_folder(spark, "token-files")
    write_token_files(docs, out, byte_tokenizer())
    found = map_token_files(spark, out, lambda ids: crc32(ids.astype("<u4").tobytes()), "long")
    return found.withColumnRenamed("value", "ids_crc32")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources to target weights takes."""
    mixed = mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    ledger = rule_ledger(table(spark, folder, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), (passes("base") & passes("v1")).alias("kept"), "failed")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learned quality of every document; a fifth of the ids is never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    weights = train_quality(docs, table(spark, folder, "labels"), ~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return near_duplicates(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each document and benchmark item that the document holds."""
    docs = table(spark, folder, "documents")
    leaks = leaked_items(F.col("text"), table(spark, folder, "benchmark"), answered=False)
    return docs.select("doc_id", F.inline(leaks))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    scanned = scan_licenses(table(spark, folder, "documents"))
    return scanned.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, folder, "pages")
    text = main_text(F.col("html"), train_labeller(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn of every conversation, repaired and rendered."""
    return format_conversations(table(spark, folder, "conversations"))


def _digest(numbers: np.ndarray) -> str:
    """Checksum of integers written in decimal with commas between them."""
    return sha256(",".join(map(str, numbers.reshape(-1).tolist())).encode()).hexdigest()


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, with its distance and the cluster's spread."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    assigned = staged(found.assigned, "assigned-vectors")
    spread = dict(assigned.groupBy("cluster").agg(F.try_sum("distance")).collect())
    total = None if None in spread.values() or sum(spread.values()) >= 1 << 63 else sum(spread.values())
    about = spark.createDataFrame(
        [(cluster, spread[cluster], total, _digest(found.centroids[cluster])) for cluster in sorted(spread)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding as a four-byte code, with its error and that of its label."""
    found = encode_vectors(table(spark, folder, "embeddings"))
    coded = staged(found.vectors.select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(_digest(found.codebooks)).alias("codebooks_sha256"))


def fingerprint_classes(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document and the first document linked to it."""
    found = near_fingerprints(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))

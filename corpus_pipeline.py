"""From raw documents to token files.

Each stage is a function of (spark, documents, folder of tables) and works on
all that the stage before it kept; all but the last return the documents' own
columns. ``run`` writes what a stage returns to the shared checkpoint folder and
reads it again for the next, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsieve.llm import queries
from jobsieve.llm.decontamination import leaked_items
from jobsieve.llm.mixing import mix_sources, repeat_copies
from jobsieve.llm.near_duplicates import keep_one_of_each
from jobsieve.llm.quality_model import quality_score, train_quality
from jobsieve.llm.staging import staged


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = train_quality(docs, queries.table(spark, folder, "labels"), F.lit(True))
    return docs.where(quality_score(F.col("text"), weights) >= queries.GOOD_FROM)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    leaks = leaked_items(F.col("text"), queries.table(spark, folder, "benchmark"), answered=False)
    return docs.where(F.size(leaks) == 0)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return repeat_copies(mix_sources(docs)).select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token files; one row per document says where it stands."""
    return queries.document_tokens(spark, docs)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("benchmark decontamination", drop_leaks),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the folder's ``documents``."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

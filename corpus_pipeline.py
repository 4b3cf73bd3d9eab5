"""Corpus pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last return a subset of their input rows, unchanged,
preserving any extra columns. Every stage treats null text as empty, drops rows with a null ``doc_id``, and
returns an empty result for empty input. Duplicate rows are kept or dropped together, until deduplication
reduces them to one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlog.cluster.scratch import stage
from wardlog.llm import decontamination, queries, simhash, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the toxicity model on the labels and drop the documents it rejects."""
    return toxicity.drop_toxic(
        docs, queries.fit_toxicity(docs, queries.table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain text from a benchmark item."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents without replacement so that each domain has its target share of tokens."""
    return queries.mix_domains(docs, queries.table(spark, sf_dir, "labels")).sample(
        docs
    )


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files, then read them back and return each document's location and checksum."""
    return queries.write_and_digest_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_domains),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory and read back. This truncates
    the lineage, so losing an executor never triggers recomputation of an earlier stage.
    """
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir)).rows
    return docs

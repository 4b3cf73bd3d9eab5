"""Queries that run each operator with its production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, crc32, lower, lpad, sha2, size, when

from wardlog.cluster.scratch import create_scratch_dir
from wardlog.llm import (
    decontamination,
    host_quality,
    html_extraction,
    line_dedup,
    mixing,
    simhash,
    token_files,
    toxicity,
)
from wardlog.llm.url_filter import ALLOW, BLOCK, Rule

TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)
LOW_QUALITY = "low_quality"
# Target fractions of training tokens: high-quality text by language, plus a little low-quality text.
DOMAIN_WEIGHTS = {"en": 0.52, "de": 0.16, "fr": 0.16, "es": 0.11, LOW_QUALITY: 0.05}

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 10) AS width FROM split WHERE is_item AND len(words) > 0
), placed AS (
    SELECT is_item, id, len(words) AS size, unnest(range(len(words))) AS place, unnest(words) AS word FROM split
), ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT is_item, id, width, place, array_to_string(run[1:width], ' ') AS phrase
    FROM ahead JOIN widths ON place + width <= size AND (NOT is_item OR width = least(size, 10))
), hits AS (
    SELECT d.id, CAST(i.id AS VARCHAR) AS item, unnest(range(d.place, d.place + d.width)) AS word
    FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, count(word) > 0 AS contaminated
FROM split LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = table(spark, data_dir, "pages")
    return html_extraction.extract_main_text(
        pages, html_extraction.fit_block_classifier(pages)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability that each document is toxic."""
    return score_toxicity(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the document-level and source-level quality checks."""
    return host_quality.evaluate_documents(
        table(spark, data_dir, "documents"), "source"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and hash of the matched items."""
    contamination_df = decontamination.compute_contamination(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset and checksum."""
    return write_and_digest_tokens(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with near-duplicates of earlier lines removed."""
    return line_dedup.drop_duplicate_lines(table(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors and its sampling rate for :data:`DOMAIN_WEIGHTS`."""
    return mix_domains(
        table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    ).rates


def fit_toxicity(
    docs: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel | toxicity.ConstantModel:
    """Train the toxicity model, excluding a 20% holdout of the labels selected by a checksum of ``doc_id``."""
    return toxicity.fit_toxicity_model(docs, labels.where(~_is_held_out()))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` using the model from :func:`fit_toxicity`."""
    scored_df = fit_toxicity(docs, labels).score(docs)
    predicted = (
        (col("score") >= toxicity.REJECT_THRESHOLD).cast("int").alias("predicted")
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def mix_domains(docs: DataFrame, labels: DataFrame) -> mixing.Mixture:
    """Fit a mixture to :data:`DOMAIN_WEIGHTS`, using ``lang`` as the domain of documents labelled high-quality."""
    labelled_df = (
        labels.select("doc_id", "quality")
        .distinct()
        .join(docs.select("doc_id", "lang"), "doc_id")
    )
    domain = when(col("quality") == 0, LOW_QUALITY).when(
        col("quality") == 1, col("lang")
    )
    return mixing.mix(
        docs, labelled_df.select("doc_id", domain.alias("domain")), DOMAIN_WEIGHTS
    )


def write_and_digest_tokens(
    docs: DataFrame, path: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files and read back ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``path`` defaults to a new scratch directory, and ``tokenizer_dir`` to the ``TOKENIZER_DIR`` environment variable.
    """
    spark = docs.sparkSession
    path = path or create_scratch_dir(spark, "tokens").path
    token_files.write_tokens(
        docs,
        path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    return token_files.with_checksums(token_files.read_tokens(spark, path))


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string")) % 5 == 0

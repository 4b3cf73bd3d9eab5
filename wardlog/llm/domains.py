"""A text classifier that predicts domain membership probabilities."""

import logging
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, collect_set, lit

from wardlog.cluster.scratch import stage
from wardlog.llm.corpus import (
    sample_labelled_documents,
    map_texts,
    matrix_to_list_array,
    select_texts,
)
from wardlog.llm.words import to_utf8

MAX_TRAINING_ROWS = 20_000
UNKNOWN_DOMAIN = "unknown"

_FEATURE_BITS = 9
_N_FEATURES = 1 << _FEATURE_BITS
# Multiplier for Fibonacci hashing of 16-bit integers.
_HASH_MULTIPLIER = np.uint16(40503)
_MAX_ITERATIONS = 500

_log = logging.getLogger(__name__)


class DomainClassifier(NamedTuple):
    """Softmax regression over hashed byte bigrams, with one row of ``weights`` per domain."""

    domains: list[str]
    weights: np.ndarray
    biases: np.ndarray


def fit_domain_classifier(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> DomainClassifier:
    """Train on at most ``max_rows`` documents that have an entry in ``labels`` (``doc_id``, ``domain``).

    Null domains are ignored. If no document is labelled, the classifier has the single domain ``unknown``.

    For determinism, the bounded sample is fitted in a single partition sorted by id. Summing gradients in
    task completion order would round differently on each run, and the optimiser would amplify those
    differences into a different data mixture.
    """
    domain_labels = labels.select("doc_id", col("domain").cast("string").alias("label"))
    with sample_labelled_documents(docs, domain_labels, max_rows) as sample:
        domains = sorted(sample.agg(collect_set("label")).first()[0]) or [
            UNKNOWN_DOMAIN
        ]
        if len(domains) == 1:
            return DomainClassifier(domains, np.zeros((1, _N_FEATURES)), np.zeros(1))
        features_df = map_texts(
            sample,
            lambda batch: [
                matrix_to_list_array(_extract_bigram_features(batch["text"]))
            ],
            "profile ARRAY<DOUBLE>",
        )
        label_index = array_position(lit(domains), col("label")) - 1
        training_data = stage(
            features_df.select(
                "doc_id",
                label_index.alias("label"),
                array_to_vector("profile").alias("features"),
            )
        )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=1e-4,
        standardization=False,
        tol=1e-3,
        maxIter=_MAX_ITERATIONS,
    )
    with training_data as train_df:
        model = estimator.fit(train_df.repartition(1).sortWithinPartitions("doc_id"))
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        _log.warning(
            "the domain classifier had not converged after %d iterations",
            _MAX_ITERATIONS,
        )
    return DomainClassifier(
        domains, model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    )


def predict_domain_memberships(
    docs: DataFrame, classifier: DomainClassifier
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and ``posteriors`` (ordered as ``classifier.domains``) for each row.

    Tokens are words delimited by ASCII whitespace. Empty text has zero tokens.
    """

    def predict_batch(batch: pa.RecordBatch) -> list:
        logits = (
            _extract_bigram_features(batch["text"]) @ classifier.weights.T
            + classifier.biases
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return [
            _count_words(batch["text"]),
            matrix_to_list_array(exp_logits / exp_logits.sum(axis=1, keepdims=True)),
        ]

    return map_texts(
        select_texts(docs), predict_batch, "n_tokens BIGINT, posteriors ARRAY<DOUBLE>"
    )


def _extract_bigram_features(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's relative hashed byte-bigram frequencies (a unit or zero vector)."""
    data, offsets = to_utf8(texts)
    bigram_hashes = (
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ) * _HASH_MULTIPLIER >> (16 - _FEATURE_BITS)
    spans = zip(offsets[:-1], np.maximum(offsets[1:] - 1, 0))
    counts = np.stack(
        [
            np.bincount(bigram_hashes[start:stop], minlength=_N_FEATURES)
            for start, stop in spans
        ]
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _count_words(texts: pa.Array) -> np.ndarray:
    data, offsets = to_utf8(texts)
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    follows_boundary = np.append(True, is_space)
    follows_boundary[offsets] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(follows_boundary[:-1] & ~is_space), offsets)
    )

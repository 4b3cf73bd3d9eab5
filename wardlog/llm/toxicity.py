"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration."""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    collect_set,
    greatest,
    isnotnull,
    lit,
    log,
    pmod,
    struct,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.llm.corpus import (
    sample_labelled_documents,
    map_texts,
    matrix_to_list_array,
    iter_text_slices,
    select_texts,
)
from wardlog.llm.toxicity_features import Lexicon, Tokens, extract_tone_features

MAX_TRAINING_ROWS = 20_000
MAX_LEXICON_TERMS = 20_000
REJECT_THRESHOLD = 0.5

_NUM_FOLDS = 5
_CALIBRATION_FOLD = 0
# A term is counted once per distinct matching word in a document, up to this cap.
_MAX_TERM_COUNT = 8
_MIN_TOXIC_TERM_COUNT = 3
# Additive smoothing applied to each term's non-toxic count.
_NON_TOXIC_PSEUDOCOUNT = 2
_TRAINING_TASKS = 4

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ToxicityModel:
    """A learned lexicon, gradient-boosted trees trained on its features, and an isotonic calibrator."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel

    def score(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``doc_id``, ``score`` (toxicity probability, from the text alone) and ``passthrough_cols``."""
        texts = select_texts(
            docs, lit(_NUM_FOLDS).alias("fold"), *_non_text_columns(passthrough_cols)
        )
        features_df = _with_features(
            texts, self.lexicon, keep_text="text" in passthrough_cols
        )
        return self.calibration.transform(
            _with_tree_scores(self.trees, features_df)
        ).select("doc_id", "score", *passthrough_cols)


@dataclass(frozen=True)
class ConstantModel:
    """A fallback model that predicts a constant score when the labels do not include both classes."""

    chance: float

    def score(self, docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return ``doc_id``, a constant ``score`` and ``passthrough_cols``."""
        return select_texts(docs, *_non_text_columns(passthrough_cols)).select(
            "doc_id", lit(self.chance).alias("score"), *passthrough_cols
        )


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel | ConstantModel,
    threshold: float = REJECT_THRESHOLD,
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged and without a shuffle."""
    # Replace the text in the passthrough struct with a not-null flag so it is sent to the workers only once.
    row_struct = struct("*").withField("text", isnotnull("text"))
    scored = model.score(
        docs.select("doc_id", "text", row_struct.alias("row")), "row", "text"
    )
    original_text = when(col("row.text"), col("text")).cast(
        docs.select("text").schema[0].dataType
    )
    non_toxic = scored.where(col("score") < threshold)
    return non_toxic.select(
        col("row").withField("text", original_text).alias("row")
    ).select("row.*")


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_LEXICON_TERMS,
) -> ToxicityModel | ConstantModel:
    """Fit a model on at most ``max_rows`` documents that appear in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The lexicon contains the ``max_terms`` words and stems most indicative of toxicity. Training features
    use out-of-fold lexicon weights to avoid target leakage, so they behave as they would on unseen text.
    One fold is held out from tree training and used for calibration.

    Null labels are ignored, and a document with conflicting labels is treated as toxic. If either class
    is missing, a warning is logged and a constant model is returned: 1 if all labels are toxic, else 0.
    Empty texts have all-zero features and are scored like any other.
    """
    binary_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).cast("int").alias("label")
    )
    with sample_labelled_documents(docs, binary_labels, max_rows) as labelled:
        sample = labelled.withColumn("fold", pmod(F.hash("doc_id"), lit(_NUM_FOLDS)))
        classes = sample.agg(collect_set("label")).first()[0]
        if len(classes) < 2:
            _log.warning(
                "the labels hold only the classes %s, so every document gets the same score",
                classes,
            )
            return ConstantModel(float(sum(classes)))
        lexicon = _fit_lexicon(sample, max_terms)
        staged_features = stage(
            _with_features(sample, lexicon).repartition(_TRAINING_TASKS)
        )
    with staged_features as features_df:
        is_holdout = col("fold") == _CALIBRATION_FOLD
        train_df = (
            features_df
            if features_df.where(~is_holdout).isEmpty()
            else features_df.where(~is_holdout)
        )
        trees = GBTClassifier(
            maxIter=20, maxDepth=3, stepSize=0.3, maxBins=128, seed=1
        ).fit(train_df)
        return ToxicityModel(
            lexicon,
            trees,
            _fit_calibrator(_with_tree_scores(trees, features_df.where(is_holdout))),
        )


def _fit_lexicon(sample: DataFrame, max_terms: int) -> Lexicon:
    """Fit the lexicon's term weights. Version ``f`` excludes fold ``f``, and the last version uses all folds."""

    def term_weight(version: int) -> Column:
        toxic_count, non_toxic_count = (
            F.sum(
                when(
                    (col("label") == label) & (col("fold") != version), col("uses")
                ).otherwise(0)
            )
            for label in (1, 0)
        )
        log_odds = when(
            toxic_count >= _MIN_TOXIC_TERM_COUNT,
            log(toxic_count / (non_toxic_count + _NON_TOXIC_PSEUDOCOUNT)),
        )
        return greatest(log_odds, lit(0.0))

    term_counts = sample.mapInArrow(
        _count_terms, "term STRING, fold BIGINT, label BIGINT, uses BIGINT"
    )
    weighted_terms = term_counts.groupBy("term").agg(
        array(*map(term_weight, range(_NUM_FOLDS + 1))).alias("strengths")
    )
    max_weight = array_max("strengths")
    top_terms = (
        weighted_terms.where(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    weights = (
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return Lexicon(top_terms["term"].combine_chunks(), weights)


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield term counts by fold and label for each slice of documents."""
    for batch in iter_text_slices(batches):
        tokens = Tokens.of(batch["text"])
        num_docs = len(batch)
        group_ids = batch["fold"].to_numpy() * 2 + batch["label"].to_numpy()
        word_doc_keys, _ = np.unique(
            tokens.words.codes.astype(np.int64) * num_docs + tokens.words.owners,
            return_counts=True,
        )
        word_ids, doc_indices = np.divmod(word_doc_keys, num_docs)
        for terms in tokens.terms():
            encoded = terms.dictionary_encode()
            term_ids = (
                encoded.indices.fill_null(-1).to_numpy().astype(np.int64)[word_ids]
            )
            term_doc_keys, counts = np.unique(
                (term_ids * num_docs + doc_indices)[term_ids >= 0], return_counts=True
            )
            totals = np.bincount(
                term_doc_keys // num_docs * 2 * _NUM_FOLDS
                + group_ids[term_doc_keys % num_docs],
                counts.clip(max=_MAX_TERM_COUNT),
            )
            term_group_keys = np.flatnonzero(totals)
            yield pa.record_batch(
                {
                    "term": encoded.dictionary.take(
                        term_group_keys // (2 * _NUM_FOLDS)
                    ),
                    "fold": term_group_keys // 2 % _NUM_FOLDS,
                    "label": term_group_keys % 2,
                    "uses": totals[term_group_keys].astype(np.int64),
                }
            )


def _non_text_columns(columns: Iterable[str]) -> list[str]:
    return [name for name in columns if name != "text"]


def _with_features(
    df: DataFrame, lexicon: Lexicon, keep_text: bool = False
) -> DataFrame:
    def featurize_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            matrix_to_list_array(
                extract_tone_features(batch["text"], lexicon, batch["fold"].to_numpy())
            )
        ]

    features_df = map_texts(df, featurize_batch, "features ARRAY<DOUBLE>", keep_text)
    return features_df.withColumn("features", array_to_vector("features"))


def _with_tree_scores(
    trees: GBTClassificationModel, features_df: DataFrame
) -> DataFrame:
    return trees.transform(features_df).withColumn(
        "tree_score", vector_to_array("probability")[1]
    )


def _fit_calibrator(scored: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic calibrator, adding 11 points on y = x so it defaults to the raw score where data is absent."""
    identity_points = scored.sparkSession.range(11, numPartitions=1).select(
        col("id") / 10, col("id") / 10
    )
    points = scored.select("tree_score", "label").union(identity_points)
    return IsotonicRegression(featuresCol="tree_score", predictionCol="score").fit(
        points.coalesce(1)
    )

"""Tests for tone features (hand-computed) and the toxicity model (held-out data). All toxic text is synthetic."""

import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, crc32, lit

from tests.llm.support import (
    create_documents_df,
    normalize_records,
    random_words,
    make_edge_case_rows,
    random_text,
)
from tests.support import create_df, rows
from wardlog.llm import queries
from wardlog.llm.corpus import map_texts
from wardlog.llm.toxicity import ConstantModel, drop_toxic, fit_toxicity_model
from wardlog.llm.toxicity_features import FEATURES, Lexicon, extract_tone_features

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


def features(*texts):
    lexicon = Lexicon(pa.array(["zork*"]), np.array([[3.0]]))
    return [
        dict(zip(FEATURES, row))
        for row in extract_tone_features(
            pa.array(texts), lexicon, np.zeros(len(texts), int)
        )
    ]


def test_extracts_features_from_toxic_text():
    (toxic_features,) = features(
        "YOU are an 1d10t!! A b c d e f g h zorkling, stuuupid s.c.u.m damn"
    )
    assert toxic_features == pytest.approx(
        {
            "log_words": np.log(17),
            "insult_density": 3 / 16,
            "profanity_density": 1 / 16,
            "threat_density": 0,
            "learned_density": 1 / 16,
            "sure_density": 1 / 16,
            "log_hits": np.log(6),
            "top_strength": 3,
            "second_person_rate": 1 / 16,
            "aimed_density": 1 / 16,
            "capitals_rate": 1 / 16,
            "punctuation_rate": 1 / 16,
            "obfuscation_rate": 3 / 16,
            "disguised_hit_density": 3 / 16,
        }
    )


def test_features_do_not_leak_across_texts():
    _, empty_features, insult_features = features("thank you", "", "idiot")
    assert not any(empty_features.values())
    assert (insult_features["insult_density"], insult_features["aimed_density"]) == (
        1,
        0,
    )


def test_stem_pattern_requires_a_suffix():
    stem_features, suffixed_features = features("zork", "zorks")
    assert (stem_features["learned_density"], suffixed_features["learned_density"]) == (
        0,
        1,
    )


def test_learns_unseen_toxic_words_from_shared_stem(spark):
    rng = random.Random(1)
    vocabulary = random_words(rng, 400)
    texts = [
        random_text(rng, 60, vocabulary) + f" grosk{random_text(rng, 1)}" * (n % 6 == 0)
        for n in range(900)
    ]
    records = [*enumerate(texts), *make_edge_case_rows(1000)]
    labels = [
        *((n, int(n % 6 == 0)) for n in range(600)),
        (1, None),
        (0, 0),
        (0, 1),
        (None, 1),
        (5000, 1),
        (1000, 0),
    ]
    docs_df = create_documents_df(spark, records)

    scores = rows(
        fit_toxicity_model(
            docs_df, create_df(spark, LABELS_SCHEMA, labels), max_rows=500
        ).score(docs_df)
    )

    assert [doc_id for doc_id, _ in scores] == [
        doc_id for doc_id, _ in normalize_records(records)
    ]
    assert all(0 <= score <= 1 for _, score in scores)
    assert [
        doc_id for doc_id, score in scores if score >= 0.5 and 600 <= doc_id < 1004
    ] == list(range(600, 900, 6))


def test_drop_toxic_preserves_retained_rows_and_sends_each_text_to_workers_once(
    spark, monkeypatch
):
    texts = ["you stupid idiot" if n % 2 else "a fine day" for n in range(60)]
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(texts),
            (60, None),
            (62, ""),
            (64, "a rare dày"),
            (None, "a fine day"),
        ],
    )
    model = fit_toxicity_model(
        docs_df, create_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(65)])
    )
    monkeypatch.setattr(
        "wardlog.llm.toxicity.map_texts", map_texts_spy := Mock(wraps=map_texts)
    )

    non_toxic_df = drop_toxic(docs_df, model)

    assert non_toxic_df.dtypes == docs_df.dtypes
    assert rows(non_toxic_df) == rows(docs_df.where("doc_id % 2 = 0"))
    assert rows(drop_toxic(docs_df, ConstantModel(0.0))) == rows(
        docs_df.where("doc_id IS NOT NULL")
    )
    assert str(map_texts_spy.call_args.args[0].collect()).count("a rare dày") == 1


def test_f1_and_brier_score_on_held_out_documents(spark, recorded):
    scored_df = queries.toxicity_scores(spark, recorded).where("held_out")
    labeled_df = scored_df.join(queries.table(spark, recorded, "labels"), "doc_id")
    true_positives, f1_denominator, brier_score = labeled_df.agg(
        F.sum(col("predicted") * col("toxic")),
        F.sum(col("predicted") + col("toxic")),
        avg((col("score") - col("toxic")) ** 2),
    ).first()

    assert 2 * true_positives / f1_denominator >= 0.8
    assert brier_score < 0.05


@pytest.mark.parametrize(
    ("labels", "chance"), [([], 0.0), ([(0, 0)], 0.0), ([(0, 1)], 1.0)]
)
def test_single_class_labels_warn_and_return_constant_model(
    spark, caplog, labels, chance
):
    docs_df = create_documents_df(spark, ["text", None])
    model = fit_toxicity_model(docs_df, create_df(spark, LABELS_SCHEMA, labels))

    assert model == ConstantModel(chance)
    assert rows(model.score(docs_df)) == [(0, chance), (1, chance)]
    assert "same score" in caplog.text


def test_held_out_labels_are_excluded_from_training(spark):
    ids_df = spark.range(100).select(col("id").alias("doc_id"))
    labels_df = ids_df.withColumn(
        "toxic", (crc32(col("doc_id").cast("string")) % 5 == 0).cast("int")
    )
    scored_df = queries.score_toxicity(
        ids_df.withColumn("text", lit("words")), labels_df
    )
    assert set(rows(scored_df, "held_out", "score")) == {(False, 0.0), (True, 0.0)}

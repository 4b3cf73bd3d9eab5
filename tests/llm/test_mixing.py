"""Tests that sampling rates meet the target domain mixture, or get as close as the corpus allows."""

import random

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    normalize_records,
    make_edge_case_rows,
    random_text,
)
from tests.support import create_df, sort_nulls_first, rows
from wardlog.llm.domains import fit_domain_classifier
from wardlog.llm.mixing import fit_sampling_rates, mix

DOMAINS = ["code", "news", "talk"]
LABELS_SCHEMA = "doc_id BIGINT, domain STRING"


def create_memberships_df(spark, token_counts, posteriors):
    records = zip(
        range(len(token_counts)),
        map(int, token_counts),
        np.asarray(posteriors, float).tolist(),
    )
    return create_df(
        spark, "doc_id BIGINT, n_tokens BIGINT, posteriors ARRAY<DOUBLE>", list(records)
    )


def collect_rates_column(mixture, column_name):
    return np.array([value for _, value in rows(mixture.rates, "doc_id", column_name)])


def test_sampling_rates_meet_targets_with_soft_memberships(spark):
    rng = np.random.default_rng(1)
    token_counts = rng.integers(0, 500, 4000)
    posteriors = rng.dirichlet([2.0, 0.7, 0.4], 4000)

    weights = {"code": 4, "news": 3, "talk": 3}
    mixture = fit_sampling_rates(
        create_memberships_df(spark, token_counts, posteriors),
        DOMAINS,
        weights,
        1e6,
        max_rate=3,
    )

    rates = collect_rates_column(mixture, "rate")
    copies = collect_rates_column(mixture, "copies")
    assert (rates.min(), rates.max()) == (0, 3)
    assert rates * token_counts @ posteriors == pytest.approx([4e5, 3e5, 3e5], abs=1e3)
    assert rates * token_counts @ posteriors == pytest.approx(
        list(mixture.expected.values())
    )
    assert np.abs(copies - rates).max() < 1
    assert copies * token_counts @ posteriors == pytest.approx(
        [4e5, 3e5, 3e5], rel=0.03
    )


def test_infeasible_targets_warn_and_use_closest_totals(spark, caplog):
    one_hot_df = create_memberships_df(spark, [100, 1000, 50], np.eye(3))

    mixture = fit_sampling_rates(
        one_hot_df, DOMAINS, {"code": 1, "news": 1, "poems": 1}, total_tokens=800
    )

    assert collect_rates_column(mixture, "rate") == pytest.approx([1, 0.4, 0], abs=0.02)
    assert "out of reach" in caplog.text and "poems" in caplog.text


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        fit_sampling_rates(
            create_memberships_df(spark, [1], [[1, 0, 0]]), DOMAINS, {"code": -1}
        )


def test_mix_classifies_domains_and_samples_to_target_weights(spark):
    rng = random.Random(2)
    vocabularies = {
        "code": ["def", "x=1;", "(y)", "{z}", "if"],
        "news": ["the", "mayor", "said", "today", "that"],
    }
    domains = ["code" if n % 5 == 0 else "news" for n in range(1000)]
    records = [
        *enumerate(random_text(rng, 40, vocabularies[domain]) for domain in domains),
        *make_edge_case_rows(1000, 200),
    ]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [*enumerate(domains[:200]), (0, "code"), (300, None), (None, "talk")],
    )
    docs_df = create_documents_df(spark, records)

    mixture = mix(docs_df, labels_df, {"code": 1, "news": 1})

    expected_counts = [
        (doc_id, len(text.encode().split()))
        for doc_id, text in normalize_records(records)
    ]
    assert rows(mixture.rates, "doc_id", "n_tokens") == sort_nulls_first(
        expected_counts
    )
    code_df = mixture.rates.where("doc_id < 1000 AND posteriors['code'] > 0.5")
    assert rows(code_df, "doc_id") == [(n,) for n in range(0, 1000, 5)]
    sampled_df = mixture.sample(docs_df)
    sampled_domains = [
        domains[n] for (n,) in rows(sampled_df.where("doc_id < 1000"), "doc_id")
    ]
    assert sampled_domains.count("code") / len(sampled_domains) == pytest.approx(
        0.5, abs=0.06
    )
    assert sampled_df.columns == docs_df.columns


def test_classifier_is_independent_of_row_order_and_partitioning(spark):
    rng = random.Random(3)
    records = [*enumerate(random_text(rng, 30) for _ in range(300))]
    labels_df = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, DOMAINS[text.count("e") % 3]) for doc_id, text in records],
    )

    first = fit_domain_classifier(create_documents_df(spark, records), labels_df)
    second = fit_domain_classifier(
        create_documents_df(spark, records[::-1]).repartition(7), labels_df
    )

    assert np.array_equal(first.weights, second.weights) and np.array_equal(
        first.biases, second.biases
    )


def test_empty_labels_leave_corpus_unchanged(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows(0))
    sampled_df = mix(docs_df, create_df(spark, LABELS_SCHEMA, []), {"code": 1}).sample(
        docs_df
    )
    assert rows(sampled_df) == rows(docs_df.where("doc_id IS NOT NULL"))


def test_empty_corpus_returns_no_rates(spark):
    mixture = mix(
        create_documents_df(spark, []),
        create_df(spark, LABELS_SCHEMA, [(1, "code")]),
        {"code": 1},
    )
    assert rows(mixture.rates, "doc_id", "rate", "copies") == []

"""Tests for document quality metrics and for host blocking based on shrinkage estimates of failure rates."""

import random
import re

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    normalize_records,
    make_edge_case_rows,
    random_text,
)
from tests.support import sort_nulls_first, rows
from wardlog.llm.host_quality import BetaPrior, evaluate_documents

SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigram_starts = {}
    for start in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[start : start + 3]), []).append(start)
    n_repeat_words = len(
        {
            start + offset
            for starts in trigram_starts.values()
            if len(starts) > 1
            for start in starts
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(line in lines[:line_no] for line_no, line in enumerate(lines)),
        n_repeat_words,
        len(words) < 50 or 100 * n_repeat_words > 50 * len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng = random.Random(1)
    vocabulary = ["a", "A", "b", "ç#", "<|>", "\n", "\n", "\r\n", "\t"]
    half_repeated = "x " * 30 + random_text(rng, 30)
    texts = [random_text(rng, rng.randint(1, 90), vocabulary) for _ in range(60)]
    texts += [
        random_text(rng, 49),
        random_text(rng, 50),
        half_repeated,
        "x " + half_repeated,
    ]
    records = [(*row, "site") for row in (*enumerate(texts), *make_edge_case_rows(100))]

    evaluated_df = evaluate_documents(create_documents_df(spark, records, SCHEMA))

    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert rows(evaluated_df, *columns) == sort_nulls_first(
        (n, *reference_quality_metrics(text))
        for n, text, _ in normalize_records(records)
    )


def test_blocks_low_quality_host_but_shrinks_small_host_toward_prior(
    spark, no_broadcast
):
    rng = random.Random(2)
    host_counts = {"spam": (36, 40), "tiny": (2, 3), None: (9, 10)} | {
        f"site{n}": (n % 4, 20) for n in range(20)
    }
    pages = [
        (random_text(rng, 60) + " ###" * 9 * (page < n_failed), host)
        for host, (n_failed, n_pages) in host_counts.items()
        for page in range(n_pages)
    ]

    evaluated_df = evaluate_documents(
        create_documents_df(spark, [(n, *page) for n, page in enumerate(pages)], SCHEMA)
    )

    assert (
        rows(evaluated_df.where("NOT kept"), "host", "base_failed", "host_worst_rule")
        == [("spam", False, "symbols")] * 40
    )
    ((tiny_rate,),) = set(
        rows(evaluated_df.where("host = 'tiny'"), "host_failure_rate")
    )
    assert 0.15 < tiny_rate < 0.5


def test_beta_prior_from_moments_recovers_true_parameters():
    rng = np.random.default_rng(3)
    sizes = rng.integers(5, 200, 20_000)
    rates = rng.binomial(sizes, rng.beta(4, 16, len(sizes))) / sizes

    prior = BetaPrior.from_moments(rates.mean(), rates.var(ddof=1), (1 / sizes).mean())

    assert prior == pytest.approx((0.2, 20), rel=0.06)


def test_handles_empty_input(spark):
    assert (
        rows(
            evaluate_documents(create_documents_df(spark, [], SCHEMA)), "doc_id", "kept"
        )
        == []
    )

"""Fit sampling rates that match target domain weights when documents belong to multiple domains.

A document with ``n`` tokens, posteriors ``p`` and rate ``r`` contributes an expected ``r * n * p[k]``
tokens to domain ``k``. The rates minimise the sum of squared errors in the per-domain token totals,
each divided by the domain's available tokens, subject to ``0 <= r <= max_rate``.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    map_from_arrays,
    posexplode,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from wardlog.cluster.scratch import stage
from wardlog.llm.corpus import select_by_ids
from wardlog.llm.domains import fit_domain_classifier, predict_domain_memberships

# Posteriors sum to one, so a step size of one never overshoots. Larger sizes are evaluated in the same pass.
_STEP_SIZES = (1, 2, 4, 16, 64, 256)
_STEPS_PER_STAGE = 8
# By default, use at most this fraction of the limiting domain, leaving headroom for multi-domain documents.
_HEADROOM = 0.9

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling ``rates`` with the target (``wanted``) and ``expected`` token counts per domain.

    ``rates`` has columns ``doc_id``, ``n_tokens``, ``posteriors`` (keyed by domain), ``rate`` and ``copies``.
    ``copies`` is the rate stochastically rounded using a hash of the id, so task retries are deterministic.
    """

    rates: DataFrame
    wanted: dict[str, float]
    expected: dict[str, float]

    def sample(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, unchanged, repeated ``copies`` times."""
        copies_df = self.rates.groupBy("doc_id").agg(F.max("copies").alias("copies"))
        return select_by_ids(
            docs,
            copies_df.select(explode(array_repeat("doc_id", "copies")).alias("doc_id")),
        )


def mix(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
) -> Mixture:
    """Train a domain classifier on ``labels`` (``doc_id``, ``domain``), then run :func:`fit_sampling_rates`."""
    classifier = fit_domain_classifier(docs, labels)
    return fit_sampling_rates(
        predict_domain_memberships(docs, classifier),
        classifier.domains,
        weights,
        total_tokens,
        max_rate,
    )


def fit_sampling_rates(
    memberships: DataFrame,
    domains: Sequence[str],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate per row of ``memberships`` (``doc_id``, ``n_tokens``, ``posteriors`` over ``domains``).

    ``weights`` are relative, and an unlisted domain has weight zero. Weights of domains missing from the
    corpus are redistributed with a warning; if no weighted domain remains, the corpus is left unchanged.
    ``total_tokens`` defaults to just under the largest mixture that the limiting domain allows.

    Uses projected gradient descent. Each step runs one aggregation over all documents and collects only
    the per-domain totals. It stops when the total error is within ``tolerance`` relative to the mixture
    size or, with a warning, when the loss plateaus because the targets are infeasible. A document with
    no tokens contributes to no total, but still gets a rate based on its posteriors.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    staged_df = stage(memberships.select("doc_id", "n_tokens", "posteriors")).rows
    (available,) = _compute_expected_tokens(staged_df, [lit(1.0)], len(domains))
    targets = _compute_target_tokens(
        dict(zip(domains, available)), weights, total_tokens, max_rate
    )
    initial_rate = min(targets.sum() / max(available.sum(), 1.0), max_rate)
    rates_df = staged_df.withColumn("rate", lit(float(initial_rate)))
    rates_df, expected = _optimize_rates(
        rates_df, initial_rate * available, available, targets, max_rate, tolerance
    )

    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    result_df = rates_df.withColumns(
        {
            "posteriors": map_from_arrays(lit(list(domains)), "posteriors"),
            "copies": floor(col("rate") + uniform_draw).cast("int"),
        }
    )
    return Mixture(
        result_df,
        dict(zip(domains, targets.tolist())),
        dict(zip(domains, expected.tolist())),
    )


def _compute_target_tokens(
    tokens_by_domain: dict[str, float],
    weights: Mapping[str, float],
    total_tokens: float | None,
    max_rate: float,
) -> np.ndarray:
    if missing_domains := [
        domain
        for domain, weight in weights.items()
        if weight and not tokens_by_domain.get(domain)
    ]:
        _log.warning("the corpus has no tokens of the domains %s", missing_domains)
    available = np.array(list(tokens_by_domain.values()))
    proportions = np.array(
        [weights.get(domain, 0.0) for domain in tokens_by_domain]
    ) * (available > 0)
    if not proportions.any():
        return available
    proportions = proportions / proportions.sum()
    if total_tokens is None:
        total_tokens = (
            _HEADROOM
            * max_rate
            * (available[proportions > 0] / proportions[proportions > 0]).min()
        )
    return proportions * total_tokens


def _optimize_rates(
    rates_df: DataFrame,
    totals: np.ndarray,
    available: np.ndarray,
    targets: np.ndarray,
    max_rate: float,
    tolerance: float,
) -> tuple[DataFrame, np.ndarray]:
    scale = 1 / np.where(available > 0, available, 1.0)

    def loss(expected: np.ndarray) -> float:
        return (expected - targets) ** 2 @ scale

    for step in count(1):
        if np.abs(totals - targets).sum() <= tolerance * targets.sum():
            break
        residuals = ((totals - targets) * scale).tolist()
        gradient = sum(
            col("posteriors")[k] * residual for k, residual in enumerate(residuals)
        )
        unclipped_rates = (
            col("rate") - step_size * gradient for step_size in _STEP_SIZES
        )
        trial_rates = [
            least(greatest(rate, lit(0.0)), lit(float(max_rate)))
            for rate in unclipped_rates
        ]
        best_rate, best_totals = min(
            zip(
                trial_rates,
                _compute_expected_tokens(rates_df, trial_rates, len(available)),
            ),
            key=lambda trial: loss(trial[1]),
        )
        if loss(best_totals) > (1 - tolerance) * loss(totals):
            _log.warning(
                "the targets %s are out of reach; the nearest totals are %s",
                targets,
                totals,
            )
            break
        rates_df = rates_df.withColumn("rate", best_rate)
        totals = best_totals
        if step % _STEPS_PER_STAGE == 0:
            rates_df = stage(rates_df).rows
    return rates_df, totals


def _compute_expected_tokens(
    df: DataFrame, rates: list[Column], n_domains: int
) -> np.ndarray:
    """Compute the expected tokens per domain for each expression in ``rates``, in a single pass."""
    trials_df = df.select(
        "n_tokens", "posteriors", posexplode(array(*rates)).alias("trial", "tried")
    )
    domain_sums = (
        F.sum(col("tried") * col("n_tokens") * col("posteriors")[k])
        for k in range(n_domains)
    )
    totals = np.zeros((len(rates), n_domains))
    for trial, tokens in (
        trials_df.groupBy("trial").agg(array(*map(zeroifnull, domain_sums))).collect()
    ):
        totals[trial] = tokens
    return totals

"""Document quality filters, and blocking of hosts whose documents mostly fail them."""

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    var_samp,
    when,
    zeroifnull,
)

from wardlog.cluster.scratch import stage
from wardlog.llm.corpus import map_texts, select_texts
from wardlog.operators.joins import lookup_join

_SYMBOLS = b"#*$%&|<>"
_REPEAT_NGRAM_SIZE = 3
_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]
_ANY_RULE = "any_rule"

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """A beta prior on a host's failure rate, parameterised by mean and strength."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float, variance: float, mean_inverse_size: float
    ) -> "BetaPrior":
        """Fit the prior to per-host rates by the method of moments, correcting for sampling variance."""
        min_strength, max_strength = _PRIOR_STRENGTHS
        bernoulli_variance = mean * (1 - mean)
        between_host_variance = variance - bernoulli_variance * mean_inverse_size
        strength = (
            bernoulli_variance * (1 - mean_inverse_size) / between_host_variance - 1
            if between_host_variance > 0
            else max_strength
        )
        return cls(mean, min(max(strength, min_strength), max_strength))

    def shrink(self, rate: Column, n_docs: Column) -> Column:
        """Return the posterior mean for a ``rate`` observed over ``n_docs`` documents."""
        return (rate * n_docs + self.mean * self.strength) / (n_docs + self.strength)


def measure_text(text: bytes) -> tuple[int, ...]:
    """Compute the metrics described in :func:`compute_document_metrics` for one UTF-8 text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).decode(errors="replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeat_words(words),
        len(lines),
    )


def _count_repeat_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_NGRAM_SIZE))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(_REPEAT_NGRAM_SIZE, bool)))
    )


def compute_document_metrics(docs: DataFrame, host: Column | str) -> DataFrame:
    """Return ``doc_id``, ``host`` and quality metrics per document, splitting words on ASCII whitespace.

    - ``n_words``: number of words.
    - ``word_chars``: total code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_lines``: non-blank lines.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """

    def compute_batch_metrics(batch: pa.RecordBatch) -> list[tuple[int, ...]]:
        return list(
            zip(*map(measure_text, batch["text"].cast(pa.binary()).to_pylist()))
        )

    host_col = (
        (col(host) if isinstance(host, str) else host).cast("string").alias("host")
    )
    return map_texts(
        select_texts(docs, host_col),
        compute_batch_metrics,
        ", ".join(f"{name} BIGINT" for name in _METRIC_COLUMNS),
    )


def build_rule_failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition over the document metric columns."""
    n_words = col("n_words")
    word_chars = col("word_chars")
    return {
        "too_short": n_words < 50,
        "repeated_words": 100 * col("n_repeat_words") > 50 * n_words,
        "repeated_lines": 100 * col("n_dup_lines") > 30 * col("n_lines"),
        "symbols": 100 * col("n_symbols") > 10 * n_words,
        "word_length": ~word_chars.between(3 * n_words, 10 * n_words),
    }


def evaluate_hosts(doc_metrics: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate document metrics to one row per ``host``, with a ``host_blocked`` flag and the reason.

    ``host_failure_rate`` is the fraction of the host's ``host_documents`` that fail any rule, shrunk towards
    a beta prior fitted across all hosts so that a few bad pages do not block a small host. A host is blocked
    if this rate exceeds ``max_failure_rate``. ``host_worst_rule`` is the rule with the highest shrunk rate.
    """
    rules = build_rule_failure_conditions()
    failure_conditions = rules | {_ANY_RULE: greatest(*rules.values())}
    n_docs = col("host_documents")
    rate_aggs = [
        avg(condition.cast("int")).alias(name)
        for name, condition in failure_conditions.items()
    ]
    docs_with_host = doc_metrics.where(isnotnull("host"))
    host_rates = stage(
        docs_with_host.groupBy("host").agg(
            count("*").alias("host_documents"), *rate_aggs
        )
    ).rows

    def aggregate_moments(rate_col: str) -> Column:
        values = (avg(rate_col), var_samp(rate_col), avg(1 / n_docs))
        return array(*map(zeroifnull, values)).alias(rate_col)

    moments = host_rates.agg(*map(aggregate_moments, failure_conditions)).first()
    shrunk_rates = {
        name: BetaPrior.from_moments(*moments[name]).shrink(col(name), n_docs)
        for name in failure_conditions
    }
    worst_rule = greatest(
        *(
            struct(shrunk_rates[name].alias("rate"), lit(name).alias("rule"))
            for name in rules
        )
    )
    return host_rates.select(
        "host",
        "host_documents",
        shrunk_rates[_ANY_RULE].alias("host_failure_rate"),
        when(worst_rule["rate"] > 0, worst_rule["rule"]).alias("host_worst_rule"),
        (shrunk_rates[_ANY_RULE] > max_failure_rate).alias("host_blocked"),
    )


def evaluate_documents(
    docs: DataFrame, host: Column | str = "source", max_failure_rate: float = 0.5
) -> DataFrame:
    """Return the metrics, ``base_failed``, ``kept`` and host-level results for each row of ``docs``.

    ``base_failed`` is true for documents that are too short (including empty ones) or consist mostly of
    repeated words. The other rules only affect the host's failure rate. A document is ``kept`` unless it
    failed or its host is blocked. A null host is never blocked, and duplicate rows are counted separately.
    """
    doc_metrics = stage(compute_document_metrics(docs, host))
    host_results = evaluate_hosts(doc_metrics.rows, max_failure_rate)
    joined = lookup_join(doc_metrics, host_results, ["host"], "left").fillna(
        {"host_blocked": False}
    )
    failure_conditions = build_rule_failure_conditions()
    base_failed = failure_conditions["too_short"] | failure_conditions["repeated_words"]
    is_kept = ~base_failed & ~col("host_blocked")
    flag_cols = [base_failed.alias("base_failed"), is_kept.alias("kept")]
    return joined.select(
        "doc_id",
        *_METRIC_COLUMNS[:-1],
        *flag_cols,
        _METRIC_COLUMNS[-1],
        *host_results.columns,
    )

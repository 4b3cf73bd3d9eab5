"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A logistic classifier scores each text block with its log-odds of being content, which becomes the capacity
of its edge from the source or to the sink. Smoothness edges between consecutive blocks, and between siblings
in the element tree, penalize labelling them differently. As a result, a one-word paragraph is kept with the
surrounding article, and a long sentence in a list of links is dropped with the list.
"""

from collections.abc import Iterable, Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, length, lit, xxhash64

from wardlog.llm.corpus import hash_sample, map_texts, iter_text_slices
from wardlog.llm.html_blocks import Block, Element, Page
from wardlog.llm.html_layout import (
    ARTICLE,
    BOILERPLATE,
    OUTSIDE_ARTICLE,
    UNMARKED,
    BlockFeatures,
    extract_zones_and_features,
)
from wardlog.llm.min_cut import min_cut_source_side

MAX_TRAINING_PAGES = 1_000
MAX_TRAINING_BLOCKS = 50_000

# Classifier weights before any training, in log-odds of being content.
PRIOR_WEIGHTS = BlockFeatures(
    bias=-4.0,
    link_share=-8.0,
    length=2.5,
    ends_sentence=0.5,
    is_paragraph=0.5,
    in_main_container=4.0,
    is_headline=6.0,
    reads_like_notice=-4.0,
)
# Log-odds offset for each markup zone.
_ZONE_LOG_ODDS = {
    BOILERPLATE: -20.0,
    OUTSIDE_ARTICLE: -4.0,
    UNMARKED: 0.0,
    ARTICLE: 2.0,
}
# Labels derived from markup are noisy, so the sample's total weight against the prior is capped at this many blocks.
_SAMPLE_WEIGHT = 50
_SMOOTHNESS_WEIGHT = 1.5
_MAX_TREE_DISTANCE = 4
_CAPACITY_SCALE = 100


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
) -> BlockFeatures:
    """Fit the classifier weights on a crawl, using each page's article markup as labels.

    Trains on a hash-based sample of at most ``max_blocks`` blocks from at most ``max_pages`` pages.
    Returns :data:`PRIOR_WEIGHTS` if no sampled page has article markup.
    """
    sampled_ids = hash_sample(
        pages.select("page_id").distinct(), ["page_id"], max_pages
    ).rows
    sample = _select_html(pages).join(broadcast(sampled_ids), "page_id", "semi")
    blocks = sample.mapInArrow(
        _extract_training_examples,
        "features ARRAY<DOUBLE>, is_content BOOLEAN, text STRING",
    )
    ordered = blocks.select(
        "features", "is_content", xxhash64("text").alias("lot")
    ).orderBy("lot", "features")
    examples = ordered.limit(max_blocks).toArrow()
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS))
    )
    return BlockFeatures(
        *_fit_logistic_regression(features, examples["is_content"].to_numpy()).tolist()
    )


def extract_main_text(
    pages: DataFrame, weights: BlockFeatures = PRIOR_WEIGHTS
) -> DataFrame:
    """Apply :func:`extract_page_text` to each row's full ``html``.

    Returns ``page_id``, ``url``, ``text`` and ``n_chars``. Null, empty and boilerplate-only pages get an
    empty text. Duplicate pages are preserved, null ids and URLs pass through, and other columns are
    ignored. Does not shuffle.
    """

    def extract_batch(batch: pa.RecordBatch) -> list[list[str]]:
        return [
            [extract_page_text(html, weights) for html in batch["text"].to_pylist()]
        ]

    extracted = map_texts(_select_html(pages), extract_batch, "text STRING")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, weights: BlockFeatures = PRIOR_WEIGHTS) -> str:
    """Return the decoded content blocks in page order, with whitespace collapsed. Ties count as boilerplate."""
    page = Page(html)
    zones, features = extract_zones_and_features(page)
    log_odds = (
        _ZONE_LOG_ODDS[zone] + sum(map(mul, weights, row))
        for zone, row in zip(zones, features)
    )
    is_content = min_cut_source_side(
        [round(logit * _CAPACITY_SCALE) for logit in log_odds],
        _build_block_edges(page.blocks),
    )
    return " ".join(block.text for block, keep in zip(page.blocks, is_content) if keep)


def _select_html(pages: DataFrame) -> DataFrame:
    html = coalesce(col("html").cast("string"), lit(""))
    return pages.select("page_id", col("url").cast("string"), html.alias("text"))


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield edges from each block to its predecessor, weighted by inverse tree distance, and its previous sibling."""
    max_capacity = _SMOOTHNESS_WEIGHT * _CAPACITY_SCALE
    last_child: dict[Element | None, int] = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, round(
                max_capacity / _tree_distance(blocks[index - 1].box, block.box)
            )
        sibling = last_child.get(block.box.parent, index)
        if sibling < index - 1:
            yield sibling, index, round(max_capacity / 2)
        last_child[block.box.parent] = index


def _tree_distance(a: Element, b: Element) -> int:
    """Return the number of levels up to the lowest common ancestor, clamped to [1, ``_MAX_TREE_DISTANCE``]."""
    ancestors_a, ancestors_b = {a}, {b}
    for distance in range(1, _MAX_TREE_DISTANCE):
        a, b = a.parent or a, b.parent or b
        ancestors_a.add(a)
        ancestors_b.add(b)
        if a in ancestors_b or b in ancestors_a:
            return distance
    return _MAX_TREE_DISTANCE


def _extract_training_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches):
        examples = []
        for page in map(Page, batch["text"].to_pylist()):
            zones, features = extract_zones_and_features(page)
            if ARTICLE in zones:
                examples += [
                    {
                        "features": list(map(float, row)),
                        "is_content": zone == ARTICLE,
                        "text": block.text,
                    }
                    for block, zone, row in zip(page.blocks, zones, features)
                    if zone != UNMARKED
                ]
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression with a unit-variance Gaussian prior.

    Uses a fixed upper bound on the Hessian, so steps cannot overshoot (Böhning, 1992).
    """
    example_weight = _SAMPLE_WEIGHT / max(len(features), _SAMPLE_WEIGHT)
    weights = prior = np.array(PRIOR_WEIGHTS)
    hessian_bound = np.eye(len(prior)) + example_weight * features.T @ features / 4
    while True:
        residuals = 1 / (1 + np.exp(-features @ weights)) - labels
        step = np.linalg.solve(
            hessian_bound, weights - prior + example_weight * features.T @ residuals
        )
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            return weights

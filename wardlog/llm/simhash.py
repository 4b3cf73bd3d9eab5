"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

The index follows Norouzi, Punjani and Fleet (2012): fingerprints within a small Hamming distance are
even closer in at least one segment, so probing a small Hamming ball around each segment finds them.
"""

from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.llm.corpus import map_texts, select_texts, select_by_ids
from wardlog.llm.union_find import find_roots, union_find
from wardlog.operators.joins import lookup_join

_BITS = 64
_SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash of UTF-8 text: a bitwise majority vote over its XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and ``fingerprint`` of every document.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has a fingerprint of zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> list[list[int]]:
        return [
            [
                fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
        ]

    return map_texts(select_texts(docs), fingerprint_batch, "fingerprint BIGINT")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    num_segments: int = 2,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest ``doc_id``. Texts with no words are treated like
    any other. Fingerprints are deduplicated first, so exact copies add only one row to the search.
    """
    fingerprints = stage(compute_fingerprints(docs, shingle_words))
    nodes = stage(
        fingerprints.rows.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    forest = union_find(find_hamming_edges(nodes.rows, max_distance, num_segments))
    components = find_roots(nodes, "node", forest).withColumnRenamed(
        "node", "component_id"
    )
    return lookup_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row per component: the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    root_counts = stage(
        groups.where(col("doc_id") == col("component_id")).groupBy("doc_id").count()
    ).rows
    root_docs = select_by_ids(docs, root_counts)
    return (
        root_docs
        if root_counts.where(col("count") > 1).isEmpty()
        else root_docs.dropDuplicates(["doc_id"])
    )


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, num_segments: int = 2
) -> DataFrame:
    """Return every pair (``a``, ``b``) of ``node`` values whose fingerprints are within ``max_distance`` bits.

    The ``fingerprint`` values must be distinct. The result may contain duplicate pairs.

    Buckets with more entries than a full Hamming ball has points are excluded from the segment join.
    Their members look up every point in their own ball instead, so a large cluster of near-duplicates
    takes linear work and does not create a hot key.
    """
    layout = _layout(max_distance, num_segments)
    ball_size = sum(comb(_BITS, distance) for distance in range(max_distance + 1))
    bucket_sizes = (
        _build_segment_index(nodes, layout).groupBy("segment", "value").count()
    )
    hot_buckets = stage(bucket_sizes.where(col("count") > ball_size))
    if hot_buckets.rows.isEmpty():
        return _edges_by_segment(nodes, layout, max_distance)

    hot_entries = lookup_join(
        _build_segment_index(nodes, layout), hot_buckets, ["segment", "value"], "semi"
    )
    hot_nodes = stage(hot_entries.select("node", "fingerprint").distinct()).rows
    other_nodes = stage(nodes.join(hot_nodes, "fingerprint", "anti")).rows
    return _edges_by_segment(other_nodes, layout, max_distance).union(
        _edges_by_hamming_ball(hot_nodes, nodes, max_distance)
    )


def _layout(max_distance: int, num_segments: int) -> dict[int, list[int]]:
    """Map each segment's bit mask to the XOR masks that enumerate its Hamming ball.

    Summing ``radius + 1`` over the segments gives ``max_distance + 1``, so by the pigeonhole principle
    every pair within ``max_distance`` matches in at least one segment.
    """
    layout = {}
    for segment in range(min(num_segments, max_distance + 1)):
        positions = range(
            segment * _BITS // num_segments, (segment + 1) * _BITS // num_segments
        )
        layout[_bit_mask(positions)] = _hamming_ball_masks(
            positions, (max_distance - segment) // num_segments
        )
    return layout


def _bit_mask(positions) -> int:
    """Return the signed 64-bit integer with the given bit positions set."""
    return sum(
        -(1 << position) if position == _BITS - 1 else 1 << position
        for position in positions
    )


def _hamming_ball_masks(positions: range, radius: int) -> list[int]:
    return [
        _bit_mask(bits)
        for distance in range(radius + 1)
        for bits in combinations(positions, distance)
    ]


def _long_array_literal(values) -> Column:
    return from_json(lit(str(list(values))), "array<bigint>")


def _build_segment_index(nodes: DataFrame, layout: dict[int, list[int]]) -> DataFrame:
    """Build an index with one row per fingerprint and segment."""
    exploded = nodes.select(
        "node", "fingerprint", explode(_long_array_literal(layout)).alias("segment")
    )
    return exploded.withColumn("value", col("fingerprint").bitwiseAND(col("segment")))


def _edges_by_segment(
    nodes: DataFrame, layout: dict[int, list[int]], max_distance: int
) -> DataFrame:
    index = _build_segment_index(nodes, layout)
    flip_masks = coalesce(
        *(
            when(col("segment") == mask, _long_array_literal(ball))
            for mask, ball in layout.items()
        )
    )
    probe_value = col("value").bitwiseXOR(col("flip"))
    # Matches are symmetric, so only probe from the larger of two neighbouring bucket values.
    expanded = index.withColumn("flip", explode(flip_masks)).where(
        probe_value <= col("value")
    )
    probes = expanded.select(
        col("node").alias("a"),
        col("fingerprint").alias("asked"),
        "segment",
        probe_value.alias("value"),
        "flip",
    )
    is_within_distance = (
        bit_count(col("asked").bitwiseXOR(col("fingerprint"))) <= max_distance
    )
    is_canonical_pair = (col("flip") != 0) | (col("asked") > col("fingerprint"))
    matches = probes.join(index, ["segment", "value"]).where(
        is_within_distance & is_canonical_pair
    )
    return matches.select("a", col("node").alias("b"))


def _edges_by_hamming_ball(
    probe_nodes: DataFrame, nodes: DataFrame, max_distance: int
) -> DataFrame:
    expanded = probe_nodes.withColumn(
        "flip",
        explode(
            _long_array_literal(_hamming_ball_masks(range(_BITS), max_distance)[1:])
        ),
    )
    probe_fingerprint = col("fingerprint").bitwiseXOR(col("flip")).alias("fingerprint")
    probes = expanded.select(col("node").alias("a"), probe_fingerprint)
    return probes.join(nodes, "fingerprint").select("a", col("node").alias("b"))

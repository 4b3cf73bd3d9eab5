"""Tests for SimHash near-duplicate grouping against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from tests.llm.support import (
    reference_connected_components,
    create_documents_df,
    normalize_records,
    make_edge_case_rows,
    random_text,
)
from tests.support import create_df, sort_nulls_first, get_physical_plan, rows
from wardlog.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    near_duplicate_groups,
)


def signed(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = text.encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def test_groups_match_all_pairs_reference(spark):
    rng = random.Random(1)
    texts = ["one", "ONE  Two", "one two", "a b c d"]
    for _ in range(8):
        words = random_text(rng, 600).split()
        for _ in range(12):
            words[rng.randrange(600)] = random_text(rng, 1)
            texts.append(" ".join(words))
    records = [
        *enumerate(rng.sample(texts, len(texts))),
        *make_edge_case_rows(1000, long_words=70_000),
    ]
    fingerprints = {
        doc_id: reference_simhash(text) for doc_id, text in normalize_records(records)
    }
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    component_ids = reference_connected_components(fingerprints, edges)
    assert any(
        0 < (fingerprints[doc_id] ^ fingerprints[component_ids[doc_id]]).bit_count() > 2
        for doc_id in fingerprints
    )

    expected = [
        (doc_id, signed(fingerprints[doc_id]), component_ids[doc_id])
        for doc_id, _ in normalize_records(records)
    ]
    assert rows(
        near_duplicate_groups(create_documents_df(spark, records))
    ) == sort_nulls_first(expected)


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(0, 2), (1, 2), (2, 2), (3, 2), (4, 3)]
)
def test_index_finds_all_edges_within_max_distance(spark, max_distance, segments):
    """At distance 1, the 256 fingerprints that share their upper 32 bits form a skewed bucket."""
    rng = random.Random(2)
    center = rng.getrandbits(64)
    neighbors = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(300)
    }
    fingerprints = sorted(
        neighbors | {center ^ low_bits for low_bits in range(256)} | {center ^ 1 << 63}
    )
    fingerprints_df = create_df(
        spark,
        "node BIGINT, fingerprint BIGINT",
        list(enumerate(map(signed, fingerprints))),
    )

    actual_edges = {
        tuple(sorted(edge))
        for edge in rows(find_hamming_edges(fingerprints_df, max_distance, segments))
    }

    pairs = combinations(range(len(fingerprints)), 2)
    assert actual_edges == {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    docs_df = create_documents_df(
        spark,
        [
            (5, "the same words"),
            (3, "The same words"),
            (3, "The same words"),
            (9, "other"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert rows(deduplicated_df, "doc_id", "fingerprint") == [
        (3, "extra"),
        (9, "extra"),
    ]


def test_empty_corpus_returns_no_groups(spark):
    assert (
        rows(
            near_duplicate_groups(create_documents_df(spark, [])),
            "doc_id",
            "fingerprint",
            "component_id",
        )
        == []
    )


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    docs_df = create_df(
        spark,
        "doc_id BIGINT, text STRING",
        [(1, "one text"), (2, "One text"), (3, "quite another")],
    )

    deduplicated_df = drop_near_duplicates(docs_df)

    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert rows(deduplicated_df) == [(1, "one text"), (3, "quite another")]

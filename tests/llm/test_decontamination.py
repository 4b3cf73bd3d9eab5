"""Tests for phrase and proximity search in the positional index, checked against a brute-force scan."""

import random
import re

import pytest

from tests.llm.support import (
    create_documents_df,
    normalize_records,
    make_edge_case_rows,
    random_text,
)
from tests.support import create_df, sort_nulls_first, rows, sql, to_sorted_tuples
from wardlog.cluster import files, scratch
from wardlog.llm import queries
from wardlog.llm.decontamination import (
    compute_contamination,
    compute_contamination_from_index,
    drop_contaminated,
)
from wardlog.llm.positional_index import (
    index_and_search,
    indexed_documents,
    read_index,
    search,
    write_index,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_hit_positions(doc_words, item_words, window, slop):
    """Return the document word positions covered by matching windows of one benchmark item."""
    width = min(window, len(item_words))
    return {
        start + offset
        for phrase in {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        }
        for start in range(len(doc_words) - width + 1)
        if all(
            word in doc_words[max(start + k - slop, 0) : start + k + slop + 1]
            for k, word in enumerate(phrase)
        )
        for offset in range(width)
    }


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    vocabulary = ["a", "A,", "b", "c.d", "É", "é", "7", "x_y", "-"]
    records = [
        *enumerate(random_text(rng, rng.randint(1, 60), vocabulary) for _ in range(80)),
        *make_edge_case_rows(100, 3000),
    ]
    items = [
        *enumerate(random_text(rng, rng.randint(2, 12), vocabulary) for _ in range(25))
    ]
    return records, [
        *items,
        items[3],
        (3, "A TIE"),
        (30, ""),
        (31, None),
        (32, "?!"),
        (None, "中文"),
    ]


@pytest.fixture(scope="module")
def index(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("index") / "postings")
    write_index(create_documents_df(spark, corpus[0]), path, segment_bytes=1000)
    return read_index(spark, path)


@pytest.mark.parametrize(("window", "slop"), [(4, 0), (10, 0), (6, 1)])
def test_hits_match_brute_force_scan(spark, corpus, index, window, slop):
    records, items = corpus
    expected = []
    for doc_id, text in normalize_records(records):
        hits = [
            (
                item_id,
                reference_hit_positions(
                    tokenize_words(text), tokenize_words(item), window, slop
                ),
            )
            for item_id, item in items
        ]
        matched_ids = sorted(
            {
                str(item_id)
                for item_id, positions in hits
                if positions and item_id is not None
            }
        )
        expected.append(
            (
                doc_id,
                len(tokenize_words(text)),
                len(set().union(*(positions for _, positions in hits))),
                matched_ids,
            )
        )

    assert rows(
        compute_contamination_from_index(
            index, create_df(spark, ITEMS_SCHEMA, items), window, slop
        )
    ) == sort_nulls_first(expected)


def test_search_results_are_independent_of_block_size(spark, corpus, index):
    items = create_df(spark, ITEMS_SCHEMA, corpus[1][:25])
    assert (
        rows(search(index, items, 4, block_bytes=200))
        == rows(search(index, items, 4))
        != []
    )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 10_000), (1, 10_000), (0, 200)])
def test_temporary_index_matches_persisted_index(
    spark, corpus, index, slop, block_bytes
):
    docs = create_documents_df(spark, corpus[0])
    items = create_df(spark, ITEMS_SCHEMA, corpus[1])

    doc_lengths, matches = index_and_search(
        docs, items, 4, slop, segment_bytes=1000, block_bytes=block_bytes
    )

    assert rows(doc_lengths) == rows(indexed_documents(index))
    assert rows(matches) == rows(search(index, items, 4, slop)) != []


def test_small_benchmark_writes_far_less_scratch_data_than_corpus_size(spark):
    rng = random.Random(2)
    texts = [random_text(rng, 1000) for _ in range(50)]
    scratch_root = scratch.create_scratch_dir(spark, "probe").path.rpartition("/")[0]
    bytes_before = files.size_in_bytes(spark, scratch_root)

    clean_df = drop_contaminated(
        create_documents_df(spark, texts),
        create_df(spark, ITEMS_SCHEMA, [(1, texts[0][:200])]),
    )

    assert rows(clean_df, "doc_id") == [(doc_id,) for doc_id in range(1, 50)]
    assert (
        files.size_in_bytes(spark, scratch_root) - bytes_before
        < sum(map(len, texts)) / 10
    )


def test_search_flags_exact_matches_and_respects_document_boundaries(spark, tmp_path):
    texts = [
        "so red fox runs far",
        "red old fox runs far",
        "it is red fox",
        "runs far off",
        "red x x fox x runs x far",
    ]
    write_index(
        create_documents_df(spark, texts).coalesce(1).sortWithinPartitions("doc_id"),
        str(tmp_path / "index"),
    )

    matches = search(
        read_index(spark, str(tmp_path / "index")),
        create_df(spark, ITEMS_SCHEMA, [(7, "Red fox runs far")]),
        slop=1,
    )

    assert rows(matches.where("exact")) == [(0, "7", 1, 5, True)]
    assert rows(matches.where("doc_id > 0")) == [(1, "7", 0, 5, False)]


def test_handles_long_run_of_repeated_word(spark):
    result = compute_contamination(
        create_documents_df(spark, ["the " * 700_000]),
        create_df(spark, ITEMS_SCHEMA, [(1, "the " * 5000)]),
    )
    assert rows(result) == [(0, 700_000, 700_000, ["1"])]


def test_preserves_uncontaminated_rows(spark):
    docs = create_documents_df(spark, ["a quoted item here", "clean", None])
    clean_df = drop_contaminated(
        docs, create_df(spark, ITEMS_SCHEMA, [(1, "Quoted item")])
    )
    assert rows(clean_df) == rows(docs.where("doc_id > 0"))


def test_handles_empty_inputs(spark):
    assert (
        rows(
            compute_contamination(
                create_documents_df(spark, []),
                create_df(spark, ITEMS_SCHEMA, [(1, "item")]),
            )
        )
        == []
    )
    assert rows(
        compute_contamination(
            create_documents_df(spark, ["some text"]),
            create_df(spark, ITEMS_SCHEMA, []),
        )
    ) == [(0, 2, 0, [])]


def test_query_matches_reference_sql(spark, recorded):
    actual = rows(queries.benchmark_contamination(spark, recorded))
    assert actual == to_sorted_tuples(
        sql(recorded, queries.BENCHMARK_CONTAMINATION_SQL)
    )
    assert any(contaminated for *_, contaminated in actual)

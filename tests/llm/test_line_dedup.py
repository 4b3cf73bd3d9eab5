"""Tests for fuzzy line deduplication, checked against all-pairs Jaccard similarity."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, size, spark_partition_id

from tests.llm.support import (
    reference_connected_components,
    create_documents_df,
    normalize_records,
    make_edge_case_rows,
    random_text,
    runs_python,
)
from tests.support import create_df, sort_nulls_first, rows
from wardlog.cluster.scratch import stage
from wardlog.llm import line_dedup, queries, union_find
from wardlog.llm.line_arrays import ArrayLineSimilarity
from wardlog.llm.line_dedup import drop_duplicate_lines, line_components
from wardlog.llm.line_minhash import LineSimilarity

WHITESPACE_CHARS = " \t\r\f\v"


@pytest.fixture(
    params=[LineSimilarity(), ArrayLineSimilarity()], ids=["expressions", "arrays"]
)
def similarity(request):
    return request.param


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def reference_line_dedup(records):
    shingle_sets = {
        line: shingles(line)
        for _, text in records
        for line in text.split("\n")
        if line.strip(WHITESPACE_CHARS)
    }

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    components = reference_connected_components(
        shingle_sets,
        [pair for pair in combinations(shingle_sets, 2) if is_similar(*pair)],
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(records)):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            if line not in components or components[line] not in seen:
                retained_lines.append(line)
            seen.add(components.get(line))
        results[doc_id] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        )
    return sort_nulls_first(results[doc_id] for doc_id, _ in records)


def apply_random_edits(rng, line, n_edits):
    words = line.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("block_chars", [2000, line_dedup.BLOCK_CHARS])
def test_keeps_one_line_per_connected_component(
    spark, similarity, monkeypatch, block_chars
):
    """Cover edit chains and loose clusters, where many edges do not involve a bucket's most frequent line."""
    monkeypatch.setattr(line_dedup, "BLOCK_CHARS", block_chars)
    rng = random.Random(1)
    lines = [
        "",
        "  ",
        "short",
        "short",
        "Short",
        "😀é中" * 9,
        "😀é中" * 9 + "😀",
        *["a common footer"] * 100,
    ]
    for _ in range(4):
        chain_line = random_text(rng, 50)
        lines += [
            chain_line := apply_random_edits(rng, chain_line, 2) for _ in range(15)
        ]
        base_line = random_text(rng, 60)
        lines += [
            apply_random_edits(rng, base_line, rng.randint(1, 4)) for _ in range(50)
        ]
    rng.shuffle(lines)
    records = [
        *enumerate("\n".join(lines[start::60]) for start in range(60)),
        *make_edge_case_rows(100, 20_000),
    ]

    result = drop_duplicate_lines(create_documents_df(spark, records), similarity)

    assert rows(result) == reference_line_dedup(normalize_records(records))
    assert not runs_python(result)


def test_finds_near_duplicates_when_bucket_pivot_is_dissimilar(
    spark, similarity, no_broadcast
):
    class SingleBucketSimilarity(type(similarity)):
        def buckets(self, lines):
            return lines.select("line_id", lit(0).cast("long").alias("bucket"))

    rng = random.Random(2)
    line = random_text(rng, 40)
    pivot_line = random_text(rng, 40)
    docs = create_documents_df(
        spark,
        [
            f"{pivot_line}\n{pivot_line}",
            line,
            apply_random_edits(rng, line, 1),
            random_text(rng, 40),
        ],
    )

    assert rows(
        drop_duplicate_lines(docs, SingleBucketSimilarity()), "doc_id", "n_removed"
    ) == [(0, 1), (1, 0), (2, 1), (3, 0)]


def test_bucketing_has_high_recall_at_similarity_threshold(spark, similarity):
    rng, lines = random.Random(3), []
    for pair_id in range(3000):
        shift = rng.choice([1, 3, 12, 40, 200])
        text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyzäöü", k=10 * shift + 7))
        lines += [(2 * pair_id, text[shift:]), (2 * pair_id + 1, text[:-shift])]
    lines_df = create_df(spark, "line_id BIGINT, line STRING", lines)

    bucket_members = (
        similarity.buckets(lines_df)
        .groupBy("bucket")
        .agg(collect_set("line_id").alias("met"))
    )
    candidate_pairs = {
        tuple(sorted(ids))
        for (ids,) in rows(bucket_members.where("size(met) > 1"), "met")
    }

    assert candidate_pairs <= {
        (2 * pair_id, 2 * pair_id + 1) for pair_id in range(3000)
    }
    assert len(candidate_pairs) > 0.99 * 3000


def test_repetitive_lines_share_buckets_only_with_similar_lines(spark, similarity):
    rng = random.Random(4)
    patterns = [f"{random_text(rng, 2)}😀 " for _ in range(200)]
    lines = [
        (2 * pair_id + is_longer, pattern * (60 + 90 * is_longer))
        for pair_id, pattern in enumerate(patterns)
        for is_longer in (0, 1)
    ]
    buckets = similarity.buckets(create_df(spark, "line_id BIGINT, line STRING", lines))

    bucket_members = buckets.groupBy("bucket").agg(collect_set("line_id").alias("met"))
    candidate_pairs = {tuple(sorted(ids)) for (ids,) in rows(bucket_members, "met")}

    assert candidate_pairs == {(2 * pair_id, 2 * pair_id + 1) for pair_id in range(200)}


def test_near_duplicates_share_bucket_in_any_unicode_script(spark, similarity):
    rng = random.Random(5)
    alphabets = ["abcdefgh", "abcdéèüß", "абвгдежз", "中文字符串相似度", "😀😁😂🙂🙃😉"]
    texts = ["".join(rng.choices(alphabet, k=300)) for alphabet in alphabets]
    lines = [
        (2 * pair_id + has_suffix, text + "…" * has_suffix)
        for pair_id, text in enumerate(texts)
        for has_suffix in (0, 1)
    ]
    buckets = similarity.buckets(create_df(spark, "line_id BIGINT, line STRING", lines))

    bucket_members = (
        buckets.groupBy("bucket")
        .agg(collect_set("line_id").alias("met"))
        .where("size(met) > 1")
    )

    assert {tuple(sorted(ids)) for (ids,) in rows(bucket_members, "met")} == {
        (n, n + 1) for n in range(0, 10, 2)
    }


def test_similarity_threshold_is_inclusive(spark):
    text = "abcdefghijklmnopqr"
    similarity = LineSimilarity()
    pairs = create_df(
        spark, "a STRING, b STRING", [(text[:16], text[1:17]), (text[:16], text[1:18])]
    )
    is_similar = similarity.alike(
        similarity.shingle_set(col("a")), similarity.shingle_set(col("b"))
    )
    assert rows(pairs.select(F.length("b"), is_similar)) == [(16, True), (17, False)]


def test_links_to_pivots_uses_distinct_code_point_shingles(spark, similarity):
    text = "aé中😀bcdefghijklmno"
    pairs = [
        (text[:16], text[1:17]),
        (text[:16], text[1:18]),
        ("ab" * 5, "ab" * 50),
        ("é" * 9, "ũ" * 9),
        ("a", "a "),
    ]
    records = [(line_id, -line_id, *pair) for line_id, pair in enumerate(pairs, 1)]
    candidates_df = create_df(
        spark, "line_id BIGINT, pivot BIGINT, line STRING, pivot_line STRING", records
    )

    edges = similarity.links_to_pivots(candidates_df)

    assert rows(edges) == [(1, -1), (3, -3)]
    assert runs_python(edges) == isinstance(similarity, ArrayLineSimilarity)


def test_line_components_reports_count_and_first_occurrence(spark):
    line = random_text(random.Random(6), 40)
    docs = create_documents_df(spark, [f"alone\n{line}", f"{line}!\n{line}"])

    actual = rows(line_components(docs), "doc_id", "line_no", "copies", "component")

    assert [row[:3] for row in actual] == [(0, 0, 1), (0, 1, 2), (1, 0, 1)]
    assert actual[0][3] != actual[1][3] == actual[2][3]


def test_handles_empty_input(spark, similarity):
    result = drop_duplicate_lines(create_documents_df(spark, []), similarity)
    assert rows(result, "doc_id", "text", "n_lines", "n_removed") == []


def test_query_uses_no_python_udfs(spark, tmp_path, monkeypatch):
    staged_dfs = []
    line = random_text(random.Random(7), 40)
    for module in (line_dedup, union_find):
        monkeypatch.setattr(
            module, "stage", lambda df: staged_dfs.append(df) or stage(df)
        )
    create_documents_df(spark, [line, f"{line}!"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    result = queries.deduplicated_lines(spark, str(tmp_path))

    assert rows(result, "doc_id", "n_removed") == [(0, 0), (1, 1)]
    assert staged_dfs and not any(map(runs_python, [*staged_dfs, result]))


def test_singleton_buckets_are_not_materialized(spark, monkeypatch):
    row_counts, rng = [], random.Random(8)

    def stage_and_count(df):
        staged = stage(df)
        row_counts.append(staged.rows.count())
        return staged

    monkeypatch.setattr(line_dedup, "stage", stage_and_count)

    result = drop_duplicate_lines(
        create_documents_df(spark, [random_text(rng, 40) for _ in range(50)])
    )

    assert rows(result, "n_removed") == [(0,)] * 50
    assert max(row_counts) == 50


def test_hot_bucket_is_split_across_partitions_without_losing_lines(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr(line_dedup, "_SAMPLE_ONE_IN", 10)

    class FirstLetterSimilarity(LineSimilarity):
        def buckets(self, lines):
            return lines.select("line_id", F.ascii("line").cast("long").alias("bucket"))

    docs = create_documents_df(
        spark, [*(f"a{number}" for number in range(800)), "b1", "b2", "c1", "c1"]
    )
    buckets = FirstLetterSimilarity().buckets(line_dedup._distinct_lines(docs))

    shared_buckets = line_dedup._filter_shared_buckets(
        buckets, line_dedup._find_hot_buckets(docs, FirstLetterSimilarity())
    )

    assert rows(shared_buckets) == rows(buckets.where(col("bucket") != ord("c")))
    assert max(rows(shared_buckets.groupBy(spark_partition_id()).count(), "count")) < (
        200,
    )


def test_shingle_count_matches_reference_for_all_line_lengths(spark):
    text = "".join(random.Random(9).choices("abcé中😀", k=60))
    lines = [(length, text[:length]) for length in range(len(text) + 1)]
    lines_df = create_df(spark, "length INT, line STRING", lines)

    shingle_counts = lines_df.select(
        "length", size(LineSimilarity().shingle_set(col("line")))
    )

    assert rows(shingle_counts) == [
        (length, len(shingles(line))) for length, line in lines
    ]

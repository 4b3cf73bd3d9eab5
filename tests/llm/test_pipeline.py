"""End-to-end pipeline tests on recorded documents with injected test cases and edge-case rows."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.support import make_edge_case_rows, random_text, add_conflicting_columns
from tests.support import create_df, rows
from wardlog.cluster.scratch import stage
from wardlog.llm.queries import table
from wardlog.operators.frames import union_all

ORIGINAL, COPY, QUOTING, RUDE = range(10**9, 10**9 + 4)


@pytest.fixture(scope="module")
def survivors(spark, data_root):
    """Run the pipeline and return the document IDs remaining after each stage, plus the final DataFrame."""
    data_dir = str(data_root / "sf0.01")
    text = random_text(random.Random(1), 20, ["the", "of", "and", "to", "in"])
    benchmark_row = table(spark, data_dir, "benchmark").first()
    # The toxic text is synthetic test data.
    injected_texts = [
        text,
        text.replace(" ", "  "),
        f"the of {benchmark_row.text} and to",
        "the idiot and the stupid moron, the loser",
    ]
    injected_df = create_df(
        spark,
        "doc_id BIGINT, text STRING",
        [*enumerate(injected_texts, ORIGINAL), *make_edge_case_rows(2 * 10**9)],
    )
    docs_df = add_conflicting_columns(
        union_all(table(spark, data_dir, "documents"), injected_df)
    )
    input_columns, ids_by_stage = docs_df.columns, {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = stage(transform(spark, docs_df, data_dir)).rows
        ids_by_stage[stage_name] = [doc_id for (doc_id,) in rows(docs_df, "doc_id")]
    return ids_by_stage, docs_df


def test_each_filter_removes_its_injected_document(survivors):
    ids_by_stage, _ = survivors
    remaining_injected_ids = [
        [n for n in (ORIGINAL, COPY, QUOTING, RUDE) if n in ids]
        for ids in ids_by_stage.values()
    ]
    assert remaining_injected_ids[:3] == [
        [ORIGINAL, COPY, QUOTING],
        [ORIGINAL, QUOTING],
        [ORIGINAL],
    ]


def test_stages_only_remove_documents_and_all_remaining_are_tokenized(survivors):
    ids_by_stage, digests_df = survivors
    non_toxic_ids, deduplicated_ids, decontaminated_ids, sampled_ids, tokenized_ids = (
        ids_by_stage.values()
    )

    assert (
        set(non_toxic_ids)
        > set(deduplicated_ids)
        > set(decontaminated_ids)
        > set(sampled_ids)
    )
    assert (
        len(set(deduplicated_ids)) == len(deduplicated_ids)
        and len(sampled_ids) > len(decontaminated_ids) / 2
    )
    assert tokenized_ids == sampled_ids
    assert digests_df.agg(
        F.max(col("start") + col("n_tokens")) == F.sum("n_tokens")
    ).first()[0]


def test_empty_tables_return_empty_result(spark, data_root, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        table(spark, str(data_root / "sf0.001"), name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert (
        rows(
            corpus_pipeline.run(spark, str(tmp_path)),
            "doc_id",
            "start",
            "n_tokens",
            "ids_crc32",
        )
        == []
    )

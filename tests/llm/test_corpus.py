"""Tests for bounded hash sampling (checked against a full sort), selection by id, and worker memory release."""

from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from tests.llm.support import create_documents_df
from tests.support import create_df, rows
from wardlog.llm.corpus import hash_sample, iter_text_slices, select_by_ids


def reference_hash_sample(df, max_rows):
    return rows(df.orderBy(xxhash64("id"), "id").limit(max_rows))


@pytest.mark.parametrize("total, max_rows", [(0, 5), (5, 0), (7, 5), (20_000, 50)])
def test_hash_sample_selects_smallest_hashes(spark, total, max_rows):
    df = spark.range(total, numPartitions=7)
    assert rows(hash_sample(df, ["id"], max_rows).rows) == reference_hash_sample(
        df, max_rows
    )


def test_hash_sample_returns_max_rows_when_all_hashes_are_large(spark):
    df = spark.range(400).where(xxhash64("id") > 1 << 62)
    sample = rows(hash_sample(df, ["id"], 10).rows)
    assert len(sample) == 10 and sample == reference_hash_sample(df, 10)


def test_hash_sample_keeps_all_rows_of_small_input_including_null_key(spark):
    df = create_df(spark, "id BIGINT, note STRING", [(None, "a"), (1, None)])
    assert rows(hash_sample(df, ["id"], 5).rows) == rows(df)


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_select_by_ids_returns_row_once_per_id_occurrence(spark, configure, threshold):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    docs = create_documents_df(
        spark, [(1, "once"), (1, None), (2, "twice"), (3, "never"), (None, "nobody's")]
    )

    selected_df = select_by_ids(
        docs, create_df(spark, "doc_id BIGINT", [(1,), (2,), (2,), (4,), (None,)])
    )

    assert selected_df.dtypes == docs.dtypes
    assert rows(selected_df, "doc_id", "text") == [
        (1, None),
        (1, "once"),
        (2, "twice"),
        (2, "twice"),
    ]


@pytest.mark.parametrize("allocator", ["default_memory_pool", "system_memory_pool"])
def test_releases_unused_memory_before_and_after_task(monkeypatch, allocator):
    batches = [pa.record_batch({"text": ["one", "two"]})] * 3
    pool = Mock()
    monkeypatch.setattr(pa, allocator, lambda: pool)

    assert [pool.release_unused.call_count for _ in iter_text_slices(batches)] == [
        1,
        1,
        1,
    ]
    assert pool.release_unused.call_count == 2

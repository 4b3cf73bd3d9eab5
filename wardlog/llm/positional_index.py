"""Build a positional inverted index of a corpus and run phrase and proximity searches against it.

The index is a Parquet table of postings: a ``term`` and its ``positions`` within a ``segment``, which
is a few megabytes of concatenated documents. Segment size bounds every posting list, even for frequent
terms, and segments are searched independently. An empty boundary term precedes each document so that
phrases cannot span documents, and its row stores the segment's ``doc_ids``.

A word is a sequence of digits, letters a-z and non-ASCII characters, after A-Z are lower-cased.
"""

from collections.abc import Iterable, Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    inline,
    isnull,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from wardlog.cluster.scratch import create_scratch_dir, stage
from wardlog.llm.corpus import chunk_by_size, iter_text_slices, select_texts
from wardlog.llm.words import split_words
from wardlog.operators.frames import empty_frame, union_all

SEGMENT_BYTES = 8 << 20
ITEM_BLOCK_BYTES = 4 << 20

_POSTINGS_SCHEMA = (
    "segment BIGINT, term STRING, positions ARRAY<INT>, doc_ids ARRAY<BIGINT>"
)
_MATCHES_SCHEMA = (
    "doc_id BIGINT, item_id STRING, start BIGINT, end BIGINT, exact BOOLEAN"
)
_BOUNDARY_TERM = ""
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_CANDIDATE_BATCH_SIZE = 1 << 19
# Each posting is packed into a single sort key: term id * stride + position.
_SPAN_KEY_STRIDE = 1 << 32


def write_index(docs: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Index every word in ``docs`` and write the postings to a new directory, without a shuffle."""

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() * _SPAN_KEY_STRIDE
        for segment_id, batch in enumerate(
            iter_text_slices(batches, segment_bytes), first_segment_id
        ):
            yield _build_postings(segment_id, batch)

    postings_df = select_texts(docs).mapInArrow(index_partition, _POSTINGS_SCHEMA)
    # Parquet v2 delta-encodes the ascending positions.
    options = {"parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}
    postings_df.write.options(**options).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the postings written by :func:`write_index`."""
    return spark.read.schema(_POSTINGS_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``n_words`` for each indexed row."""
    boundaries = col("positions")

    def build_doc_stats(doc_id, i):
        n_words = (boundaries[i + 1] - boundaries[i] - 1).cast("long")
        return struct(doc_id.alias("doc_id"), n_words.alias("n_words"))

    return index.where(col("term") == _BOUNDARY_TERM).select(
        inline(transform("doc_ids", build_doc_stats))
    )


def search(
    index: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> DataFrame:
    """Find document spans that match ``window`` consecutive words of ``items`` (``item_id``, ``text``).

    An item shorter than the window must match in full, and one with no words matches nothing. With
    ``slop``, a span also matches if each word occurs within that distance of its expected position;
    ``exact`` distinguishes the two match types. Each row has ``doc_id``, ``item_id`` as a string, and
    the word offsets ``start`` and ``end`` (exclusive). Overlapping or adjacent matches of the same item
    and match type are merged.

    Items are broadcast in blocks of about ``block_bytes``, and only the postings for a block's terms
    are shuffled.
    """
    distinct_items_df, n_blocks = _distinct_items(items, block_bytes)
    block_id_col = pmod(xxhash64("item_id", "text"), lit(n_blocks))
    blocks = (
        _Windows.of(distinct_items_df.where(block_id_col == block_id).toArrow(), window)
        for block_id in range(n_blocks)
    )
    match_dfs = (
        _search_block(index, block, slop) for block in blocks if len(block.items)
    )
    return union_all(empty_frame(index.sparkSession, _MATCHES_SCHEMA), *match_dfs)


def index_and_search(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    slop: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    block_bytes: int = ITEM_BLOCK_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Build a temporary index of ``docs`` and return the results of :func:`indexed_documents` and :func:`search`.

    If the items fit in one block, each segment is built and searched in the same task, so no postings
    are written or shuffled. Otherwise all blocks share an index written to a scratch directory.
    """
    spark = docs.sparkSession
    distinct_items_df, n_blocks = _distinct_items(items, block_bytes)
    if n_blocks > 1:
        path = f"{create_scratch_dir(spark, 'index').path}/postings"
        write_index(docs, path, segment_bytes)
        index = read_index(spark, path)
        return indexed_documents(index), search(
            index, distinct_items_df, window, slop, block_bytes
        )
    broadcast_windows = spark.sparkContext.broadcast(
        tuple(_Windows.of(distinct_items_df.toArrow(), window))
    )

    def search_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = _Windows(*broadcast_windows.value)
        for segment_id, batch in enumerate(iter_text_slices(batches, segment_bytes)):
            postings = pa.table(_build_postings(segment_id, batch))
            segment = _Segment(
                postings.filter(pc.is_in(postings["term"], windows.needed_terms())),
                windows.vocabulary,
            )
            word_counts = pa.table(
                {
                    "doc_id": segment.doc_ids,
                    "n_words": np.diff(segment.boundaries).astype(np.int64) - 1,
                }
            )
            matches = _find_matches(segment, windows, slop)
            yield from pa.concat_tables(
                [matches, word_counts], promote_options="default"
            ).to_batches()

    results_df = stage(
        select_texts(docs).mapInArrow(
            search_segments, f"{_MATCHES_SCHEMA}, n_words BIGINT"
        )
    ).rows
    is_match = isnull("n_words")
    return results_df.where(~is_match).select("doc_id", "n_words"), results_df.where(
        is_match
    ).drop("n_words")


def _distinct_items(items: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the deduplicated items with non-empty text and the number of blocks they require."""
    columns = [col(name).cast("string") for name in ("item_id", "text")]
    distinct_items_df = stage(
        items.select(*columns).where(col("text") != "").distinct()
    ).rows
    return distinct_items_df, ceil(
        (distinct_items_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
        / block_bytes
    )


def _build_postings(segment_id: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(batch["text"], _WORD_TRANSLATION_TABLE)
    boundaries = np.append(0, np.cumsum(words.per_text + 1))
    positions = np.arange(len(words.codes)) + words.owners + 1
    positions_by_term = (
        np.sort(words.codes.astype(np.int64) * _SPAN_KEY_STRIDE + positions)
        % _SPAN_KEY_STRIDE
    )
    list_offsets = np.cumsum(
        np.concatenate([[0, len(boundaries)], np.bincount(words.codes)])
    )
    n_rows = len(list_offsets) - 1
    return pa.record_batch(
        {
            "segment": np.full(n_rows, segment_id),
            "term": pa.concat_arrays(
                [pa.array([_BOUNDARY_TERM]), words.vocabulary.cast(pa.string())]
            ),
            "positions": pa.ListArray.from_arrays(
                list_offsets, np.append(boundaries, positions_by_term).astype(np.int32)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                np.append(0, np.full(n_rows, len(batch))), batch["doc_id"]
            ),
        }
    )


class _Windows(NamedTuple):
    """Distinct sliding windows over a block of items. Short windows are padded by repeating the last term."""

    item_ids: pa.Array
    vocabulary: pa.Array
    items: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, block: pa.Table, width: int) -> "_Windows":
        words = split_words(block["text"].combine_chunks(), _WORD_TRANSLATION_TABLE)
        lengths = np.minimum(words.per_text, width)
        item_indices, window_offsets = _expand_counts(
            np.where(lengths > 0, words.per_text - lengths + 1, 0)
        )
        starts = (np.cumsum(words.per_text) - words.per_text)[
            item_indices
        ] + window_offsets
        terms = words.codes[
            starts[:, None]
            + np.minimum(np.arange(width), lengths[item_indices, None] - 1)
        ]
        distinct_windows = np.unique(
            np.column_stack([item_indices.astype(np.int32), terms]), axis=0
        )
        item_indices = distinct_windows[:, 0]
        vocabulary = words.vocabulary.cast(pa.string())
        return cls(
            block["item_id"].combine_chunks(),
            vocabulary,
            item_indices,
            lengths[item_indices],
            distinct_windows[:, 1:],
        )

    def needed_terms(self) -> pa.Array:
        return pa.concat_arrays([pa.array([_BOUNDARY_TERM]), self.vocabulary])


class _Segment:
    """One segment's postings for a block's terms, stored as a sorted array of packed keys."""

    def __init__(self, postings: pa.Table, vocabulary: pa.Array):
        is_boundary = pc.equal(postings["term"], _BOUNDARY_TERM)
        boundary_row = postings.filter(is_boundary)
        posting_lists = postings.filter(pc.invert(is_boundary))
        self.doc_ids = boundary_row["doc_ids"][0].values.to_numpy()
        self.boundaries = boundary_row["positions"][0].values.to_numpy()
        terms = (
            pc.index_in(posting_lists["term"], vocabulary).to_numpy().astype(np.int64)
        )
        terms = np.repeat(
            terms, pc.list_value_length(posting_lists["positions"]).to_numpy()
        )
        self.postings = np.sort(
            terms * _SPAN_KEY_STRIDE
            + pc.list_flatten(posting_lists["positions"]).to_numpy()
        )
        self.frequencies = np.bincount(terms, minlength=len(vocabulary))
        self._list_starts = np.cumsum(self.frequencies) - self.frequencies

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.boundaries, positions) - 1

    def occurrences(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``terms`` and the position of every occurrence of those terms."""
        term_indices, posting_offsets = _expand_counts(self.frequencies[terms])
        return (
            term_indices,
            self.postings[self._list_starts[terms[term_indices]] + posting_offsets]
            % _SPAN_KEY_STRIDE,
        )

    def holds(
        self, terms: np.ndarray, min_pos: np.ndarray, max_pos: np.ndarray
    ) -> np.ndarray:
        """Return whether each term occurs between its ``min_pos`` and ``max_pos``, inclusive."""
        next_keys = self.postings.take(
            np.searchsorted(self.postings, terms * _SPAN_KEY_STRIDE + min_pos),
            mode="clip",
        )
        return (next_keys >= terms * _SPAN_KEY_STRIDE + min_pos) & (
            next_keys <= terms * _SPAN_KEY_STRIDE + max_pos
        )


def _search_block(index: DataFrame, block: _Windows, slop: int) -> DataFrame:
    spark = index.sparkSession
    broadcast_windows = spark.sparkContext.broadcast(tuple(block))

    def search_segment(postings: pa.Table) -> pa.Table:
        windows = _Windows(*broadcast_windows.value)
        return _find_matches(_Segment(postings, windows.vocabulary), windows, slop)

    terms_df = spark.createDataFrame(pa.table({"term": block.needed_terms()}))
    postings_df = index.join(broadcast(terms_df), "term", "semi")
    return postings_df.groupBy("segment").applyInArrow(search_segment, _MATCHES_SCHEMA)


def _find_matches(segment: _Segment, windows: _Windows, slop: int) -> pa.Table:
    """Find a segment's matching spans, merging them as packed keys of item, match type and position."""
    min_frequencies = segment.frequencies[windows.terms].min(axis=1)
    candidate_windows = np.flatnonzero(min_frequencies)
    start_keys = end_keys = np.zeros(0, np.int64)
    for chunk in chunk_by_size(
        min_frequencies[candidate_windows] * (2 * slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        batch_windows = candidate_windows[chunk]
        window_indices, starts, is_exact = _intersect_postings(
            segment, windows.terms[batch_windows], windows.lengths[batch_windows], slop
        )
        match_keys = (
            windows.items[batch_windows[window_indices]].astype(np.int64) * 2 + is_exact
        ) * _SPAN_KEY_STRIDE + starts
        start_keys, end_keys = _merge_intervals(
            np.append(start_keys, match_keys),
            np.append(
                end_keys, match_keys + windows.lengths[batch_windows[window_indices]]
            ),
        )
    group_keys, positions = np.divmod(start_keys, _SPAN_KEY_STRIDE)
    doc_indices = segment.document_at(positions)
    word_offsets = positions - segment.boundaries[doc_indices] - 1
    return pa.table(
        {
            "doc_id": segment.doc_ids[doc_indices],
            "item_id": windows.item_ids.take(group_keys // 2),
            "start": word_offsets,
            "end": word_offsets + end_keys - start_keys,
            "exact": group_keys % 2 == 1,
        }
    )


def _intersect_postings(
    segment: _Segment, terms: np.ndarray, lengths: np.ndarray, slop: int
) -> list[np.ndarray]:
    """Return the window index, start position and exact-match flag of each match.

    Candidate starts come from each window's rarest term. They are then filtered against the posting
    lists of the other terms in ascending frequency order, each shifted by the term's offset.
    """
    frequency_order = np.argsort(segment.frequencies[terms], axis=1)
    terms = np.take_along_axis(terms, frequency_order, axis=1).astype(np.int64)
    offsets = np.minimum(frequency_order, lengths[:, None] - 1)

    shifts = np.arange(-slop, slop + 1)
    window_indices, anchors = (
        np.repeat(column, len(shifts)) for column in segment.occurrences(terms[:, 0])
    )
    starts = anchors - offsets[window_indices, 0] + np.resize(shifts, len(anchors))
    doc_indices = segment.document_at(anchors)
    min_pos = segment.boundaries[doc_indices] + 1
    max_pos = segment.boundaries[doc_indices + 1] - 1
    candidates = np.flatnonzero(
        (starts >= min_pos) & (starts + lengths[window_indices] - 1 <= max_pos)
    )
    is_exact = np.ones(len(starts), bool)
    for rank in range(terms.shape[1]):
        term = terms[window_indices[candidates], rank]
        expected_pos = starts[candidates] + offsets[window_indices[candidates], rank]
        if slop:
            is_exact[candidates] &= segment.holds(term, expected_pos, expected_pos)
        search_range = np.maximum(expected_pos - slop, min_pos[candidates]), np.minimum(
            expected_pos + slop, max_pos[candidates]
        )
        candidates = candidates[segment.holds(term, *search_range)]
    return [window_indices[candidates], starts[candidates], is_exact[candidates]]


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs ``(i, j)`` with ``0 <= j < counts[i]``, as two arrays."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - (np.cumsum(counts) - counts)[group_indices],
    )


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals into disjoint ones."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])

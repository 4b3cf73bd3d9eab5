"""Shingle hashing and comparison for line deduplication in NumPy, which is much cheaper than SQL expressions."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from wardlog.llm.corpus import map_texts, matrix_to_list_array, chunk_by_size
from wardlog.llm.line_minhash import LineSimilarity

# Sized so that the hashes of one slice fit in the CPU cache.
_SLICE_BYTES = 1 << 15
_EDGE_SCHEMA = "a BIGINT, b BIGINT"
# An odd multiplier: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_BIN = np.iinfo(np.uint64).max
# Each uint64 packs a hash in the low bits and a tag (round number or line index within the slice) in the high bits.
_HASH_BITS, _TAG_BITS = 48, 16


class ArrayLineSimilarity(LineSimilarity):
    """:class:`LineSimilarity` on Arrow batches, with the same shingles, bands and threshold. Executors need Python."""

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id`` and the LSH ``bucket`` for each band of each distinct line (``line_id``, ``line``)."""

        def compute_buckets(batch: pa.RecordBatch) -> list[pa.Array]:
            signatures = np.concatenate(
                [self._signatures(chunk) for chunk in self._slices(batch["text"])]
            )
            buckets = np.arange(self.bands, dtype=np.uint64)
            for row in range(self.band_rows):
                buckets = _mix64(buckets ^ signatures[:, row :: self.band_rows])
            return [matrix_to_list_array(buckets.view(np.int64))]

        bucketed = map_texts(
            lines.select("line_id", col("line").alias("text")),
            compute_buckets,
            "buckets ARRAY<BIGINT>",
        )
        return bucketed.select("line_id", explode("buckets").alias("bucket"))

    def links_to_pivots(self, pairs: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) for the similar pairs in (``line_id``, ``line``, ``pivot``, ``pivot_line``)."""

        def is_similar(left: np.ndarray, right: np.ndarray) -> bool:
            return self.reached(
                len(np.intersect1d(left, right, assume_unique=True)),
                len(left),
                len(right),
            )

        def verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                is_match = map(
                    is_similar,
                    self._sets(batch["line"]),
                    self._sets(batch["pivot_line"]),
                )
                edges = pa.record_batch([batch["line_id"], batch["pivot"]], ["a", "b"])
                yield edges.filter(np.fromiter(is_match, bool))

        return pairs.select("line_id", "line", "pivot", "pivot_line").mapInArrow(
            verify_pairs, _EDGE_SCHEMA
        )

    def links_among(self, groups: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) connecting each outsider's component to those of similar lines in its group."""

        def verify_groups(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                edges = [
                    edge
                    for lines in batch["lines"]
                    for edge in self._spanning_links(lines.values)
                ]
                yield pa.record_batch(
                    list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"]
                )

        return groups.select("lines").mapInArrow(verify_groups, _EDGE_SCHEMA)

    def _spanning_links(self, lines: pa.StructArray) -> Iterator[tuple[int, int]]:
        """Yield a group's spanning edges. Components are merged as they are linked, so edges are fewer than lines."""
        shingle_sets = list(self._sets(lines.field("line")))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        line_indices, diffs = _diffs_from_majority(shingle_sets)
        base_overlaps = (
            sizes - np.bincount(line_indices, minlength=len(shingle_sets))
        ) / 2
        diff_counts = np.bincount(diffs)
        line_indices = line_indices[diff_counts[diffs] > 1]
        diffs = diffs[diff_counts[diffs] > 1]
        components = lines.field("component").to_numpy().copy()
        for index in np.flatnonzero(lines.field("is_outsider")):
            has_diff = np.zeros(len(diff_counts), bool)
            has_diff[diffs[line_indices == index]] = True
            n_common_diffs = np.bincount(
                line_indices[has_diff[diffs]], minlength=len(shingle_sets)
            )
            is_similar = self.reached(
                base_overlaps[index] + base_overlaps + n_common_diffs,
                sizes[index],
                sizes,
            )
            for other_component in set(
                components[is_similar & (components != components[index])].tolist()
            ):
                yield components[index], other_component
                components[components == other_component] = components[index]

    def _signatures(self, lines: pa.Array) -> np.ndarray:
        """Return a MinHash signature per line, rehashing its shingles in further rounds until no bin is empty."""
        hashes, counts = self._shingles(lines)
        n_bins = self.bands * self.band_rows
        signatures = np.full((len(lines), n_bins), _EMPTY_BIN, np.uint64)

        def update_bins(
            line_indices: np.ndarray, round_hashes: np.ndarray, rounds: np.ndarray | int
        ) -> np.ndarray:
            """Update each bin's minimum and return a mask of the ``line_indices`` that still have an empty bin."""
            flat_indices = line_indices * n_bins + (
                (round_hashes & (1 << _TAG_BITS) - 1) * n_bins >> _TAG_BITS
            ).view(np.int64)
            np.minimum.at(
                signatures.ravel(),
                flat_indices.ravel(),
                (round_hashes >> _TAG_BITS | rounds << _HASH_BITS).ravel(),
            )
            return (signatures == _EMPTY_BIN).any(axis=1)[line_indices]

        line_indices = np.repeat(np.arange(len(lines)), counts)
        has_empty_bin = update_bins(line_indices, hashes, 0)
        tagged_hashes = _sorted_unique(
            line_indices[has_empty_bin].view(np.uint64) << _HASH_BITS
            | hashes[has_empty_bin] >> _TAG_BITS
        )
        rounds_done = 1
        while len(tagged_hashes):
            rounds = np.arange(rounds_done, 2 * rounds_done, dtype=np.uint64)[:, None]
            round_hashes = _mix64(tagged_hashes << _TAG_BITS | rounds)
            tagged_hashes = tagged_hashes[
                update_bins(
                    (tagged_hashes >> _HASH_BITS).view(np.int64), round_hashes, rounds
                )
            ]
            rounds_done *= 2
        return signatures

    def _sets(self, lines: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted 64-bit hashes of each line's distinct shingles."""
        for chunk in self._slices(lines):
            hashes, counts = self._shingles(chunk)
            yield from (
                _sorted_unique(hashes[start:stop])
                for start, stop in pairwise([0, *np.cumsum(counts)])
            )

    def _slices(self, lines: pa.Array) -> Iterator[pa.Array]:
        sizes = pc.binary_length(lines).to_numpy() + self.shingle_chars
        return (lines[span] for span in chunk_by_size(sizes, _SLICE_BYTES))

    def _shingles(self, lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated shingle hashes of all lines and the shingle count per line."""
        width = self.shingle_chars
        encoded = lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        padded = [line.decode(errors="replace").ljust(width, "\n") for line in encoded]
        lengths = np.fromiter(map(len, padded), np.int64)
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        hashes = code_points.copy()
        for offset in range(1, width):
            hashes *= _HASH_MULTIPLIER
            hashes[:-offset] += code_points[offset:]
        is_within_line = np.ones(len(hashes), bool)
        is_within_line[np.cumsum(lengths)[:, None] - np.arange(1, width)] = False
        return _mix64(hashes[is_within_line]), lengths - width + 1


def _diffs_from_majority(
    shingle_sets: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set index and shingle id for each set's symmetric difference from the majority set."""
    set_indices = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_majority = 2 * counts > len(shingle_sets)
    majority_ids = np.flatnonzero(is_majority)
    is_extra = ~is_majority[shingle_ids]
    is_missing = np.ones((len(shingle_sets), len(majority_ids)), bool)
    is_missing[
        set_indices[~is_extra], (np.cumsum(is_majority) - 1)[shingle_ids[~is_extra]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    return np.append(set_indices[is_extra], missing_rows), np.append(
        shingle_ids[is_extra], majority_ids[missing_cols]
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values in place."""
    for shift in (32, 29):
        values ^= values >> shift
        values *= _HASH_MULTIPLIER
    values ^= values >> 32
    return values


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])

"""MinHash LSH banding and exact Jaccard similarity for lines, implemented as DataFrame expressions."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_position,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from wardlog.operators.frames import with_columns_evaluated_once

# UTF-32 is fixed-width, so shingle offsets can be computed; UTF-8 would need a scan from the start of the line.
_ENCODING, _CHARACTER_BYTES = "UTF-32", 4
# Shingles are hashed in chunks because a lambda call costs about as much as a hash.
_SHINGLES_PER_CHUNK = 16
_ROUND_BITS = 32
# Expected number of hashes per bin before the cutoff, which fills about 90% of the bins.
_THROWS_PER_BIN = 2.5
# Relative positions in a line where a few bytes are checked for an earlier occurrence.
_REPETITION_PROBE_POSITIONS = (0.3, 0.45, 0.6, 0.9)
_PROBE_BYTES = 8


@dataclass(frozen=True)
class LineSimilarity:
    """Treats lines as similar if the Jaccard similarity of their character shingles is at least ``threshold``.

    A line shorter than a shingle is treated as a single shingle. With the default bands, a pair exactly at
    the threshold shares a bucket with over 99% probability, and more similar pairs with higher probability.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 12
    band_rows: int = 4

    def buckets(self, lines: DataFrame) -> DataFrame:
        """Return ``line_id`` and the LSH ``bucket`` for each band of each distinct line (``line_id``, ``line``).

        The signature needs one hash per shingle rather than one per shingle and entry (Dahlgaard, Knudsen and
        Thorup, 2017). The hash assigns the shingle a bin and a random rank (the ``time`` column), and each bin
        keeps its minimum rank. The shingles of a short line are rehashed for several rounds to fill the bins.
        A line's bins are columns of one aggregation, so there is no shuffle if ``lines`` is partitioned by ``line_id``.
        """
        n_bins = self.bands * self.band_rows
        last_start = greatest(length("letters") - self.shingle_chars + 1, lit(1))
        n_rounds = _THROWS_PER_BIN * n_bins / ceil(last_start / col("step"))
        # If the cutoff were nullable, Catalyst would infer a filter that re-encodes every line.
        rank_cutoff = zeroifnull((n_rounds * (1 << _ROUND_BITS)).cast("long"))
        with_cutoff = self._spelled_out(lines).withColumn("deadline", rank_cutoff)
        with_rounds = with_cutoff.withColumn(
            "round", explode(sequence(lit(0).cast("long"), floor(n_rounds)))
        )
        shingles = with_rounds.withColumn(
            "place", explode(sequence(lit(1), last_start, "step"))
        )
        shingle = substring("letters", col("place"), lit(self.shingle_chars))
        # The explode blocks predicate pushdown, so the filter below does not recompute the hash.
        hashed = shingles.withColumn("hash", explode(array(xxhash64(shingle, "round"))))
        rank = shiftleft("round", _ROUND_BITS) + shiftrightunsigned(
            "hash", 64 - _ROUND_BITS
        )
        band = pmod(shiftright("hash", 8), lit(self.bands))
        row = pmod("hash", lit(self.band_rows))
        binned = hashed.where(rank < col("deadline")).select(
            "line_id",
            (band * self.band_rows + row).cast("int").alias("bin"),
            rank.alias("time"),
        )
        bin_minimums = (
            expr(f"min(time) FILTER (WHERE bin = {index}) AS entry{index}")
            for index in range(n_bins)
        )
        signatures = binned.groupBy("line_id").agg(*bin_minimums)
        buckets = explode(array(*map(self._bucket, range(self.bands))))
        return signatures.select("line_id", buckets.alias("bucket")).where(
            isnotnull("bucket")
        )

    def shingle_set(self, line: Column) -> Column:
        """Return the 64-bit hashes of a line's distinct shingles."""
        return array_distinct(self._hashes(line))

    def reached(
        self, intersection_size: Column, size: Column, other_size: Column
    ) -> Column:
        """Return whether two sets with the given sizes and intersection size meet the Jaccard threshold."""
        return (
            intersection_size
            >= (size + other_size) * (self.threshold / (1 + self.threshold)) - 1e-9
        )

    def alike(self, shingles: Column, other_shingles: Column) -> Column:
        """Return whether two arrays of shingle hashes, which may contain duplicates, meet the Jaccard threshold.

        A sentinel marks the end of the first set, so one pass gives both its size and the size of the union.
        """
        sentinel = lit(0).cast("long")
        union = array_distinct(concat(shingles, array(sentinel), other_shingles))
        size = array_position(union, sentinel) - 1
        other_size = F.size(array_distinct(other_shingles))
        return self.reached(size + other_size - (F.size(union) - 1), size, other_size)

    def links_to_pivots(self, pairs: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) for the similar pairs in (``line_id``, ``line``, ``pivot``, ``pivot_line``)."""
        hashed = pairs.withColumns(
            {name: self._hashes(col(name)) for name in ("line", "pivot_line")}
        )
        compared = hashed.select(
            "line_id",
            "pivot",
            self.alike(col("line"), col("pivot_line")).alias("alike"),
        )
        verified = with_columns_evaluated_once(compared, is_link=col("alike")).where(
            "is_link"
        )
        return verified.select(col("line_id").alias("a"), col("pivot").alias("b"))

    def links_among(self, groups: DataFrame) -> DataFrame:
        """Return edges (``a``, ``b``) connecting each outsider's component to those of similar lines in its group.

        Each line in a group is represented by a short diff (``changes``): the symmetric difference between its
        shingles and those of a base line. The intersection size of two lines is the sum of their ``credit`` values
        plus the number of diff entries they share. Entries unique to one line cannot be shared, so most pairs are
        pruned on counts alone. The columns other than ``lines`` form the group key. There is no shuffle if
        ``groups`` is partitioned by them.
        """
        keys = groups.drop("lines").columns

        # Lines are exploded and regrouped because operations on full sets run several times slower inside a lambda.
        def regroup(lines: DataFrame, *fields: Column | str) -> DataFrame:
            collected = collect_list(
                struct("is_outsider", "component", "size", *fields)
            )
            return lines.groupBy(*keys).agg(collected.alias("lines"))

        with_base_line = with_columns_evaluated_once(
            groups, base_line=array_min("lines")["line"]
        )
        with_base_set = with_base_line.withColumn(
            "base", self.shingle_set(col("base_line"))
        )
        shingles = when(col("line") == col("base_line"), col("base")).otherwise(
            self.shingle_set(col("line"))
        )
        with_shingles = with_base_set.select(
            *keys, "base_line", "base", inline("lines")
        ).withColumn("shingles", shingles)
        diff = concat(
            array_except("shingles", "base"), array_except("base", "shingles")
        )
        with_diffs = with_columns_evaluated_once(
            with_shingles, size=F.size("shingles"), changes=diff
        )

        pooled_diffs = regroup(with_diffs, "changes").withColumn(
            "pool", sort_array(flatten("lines.changes"))
        )
        duplicates = F.filter(
            "pool", lambda shingle, index: shingle == get("pool", index - 1)
        )
        with_repeated = pooled_diffs.withColumn(
            "repeated", array_distinct(duplicates)
        ).select(*keys, "repeated", inline("lines"))
        shared_diff = array_intersect("repeated", "changes")
        pruned = with_columns_evaluated_once(
            with_repeated,
            credit=(col("size") - F.size("changes")) / 2,
            sharable=shared_diff,
        )

        def find_edges(line: Column) -> Column:
            def is_match(other: Column) -> Column:
                def meets_threshold(n_common: Column) -> Column:
                    return self.reached(
                        line["credit"] + other["credit"] + n_common,
                        line["size"],
                        other["size"],
                    )

                diffs = (line["sharable"], other["sharable"])
                should_compare = ~other["is_outsider"] | (
                    other["component"] < line["component"]
                )
                return (
                    should_compare
                    & meets_threshold(least(*map(F.size, diffs)))
                    & meets_threshold(F.size(array_intersect(*diffs)))
                )

            neighbours = when(
                line["is_outsider"],
                array_distinct(F.filter("lines", is_match)["component"]),
            )
            return struct(line["component"].alias("a"), neighbours.alias("linked"))

        regrouped = regroup(pruned, "credit", "sharable")
        return regrouped.select(inline(transform("lines", find_edges))).select(
            "a", explode("linked").alias("b")
        )

    def _bucket(self, band: int) -> Column:
        """Return the hash of one signature band, or null if all its bins are empty."""
        entry_columns = [
            f"entry{band * self.band_rows + row}" for row in range(self.band_rows)
        ]
        return when(
            isnotnull(coalesce(*entry_columns)),
            xxhash64(lit(band).cast("long"), *entry_columns),
        )

    def _hashes(self, line: Column) -> Column:
        """Return the 64-bit hashes of a line's shingles, including duplicates."""
        width = self.shingle_chars * _CHARACTER_BYTES
        stride = _SHINGLES_PER_CHUNK * _CHARACTER_BYTES

        def last_start(utf32: Column) -> Column:
            return greatest(length(utf32) - width + 1, lit(1))

        def split_into_chunks(utf32: Column) -> Column:
            starts = sequence(lit(1), last_start(utf32), lit(stride))
            return transform(
                starts, lambda start: substring(utf32, start, lit(stride + width))
            )

        def hash_shingles(chunk: Column) -> Column:
            offsets = range(1, stride, _CHARACTER_BYTES)
            return array(
                *(xxhash64(substring(chunk, offset, width)) for offset in offsets)
            )

        encoded = encode(line, _ENCODING)
        # Transforming a one-element array binds the encoded line to a variable, so it is not recomputed per chunk.
        padded_hashes = flatten(
            transform(transform(array(encoded), split_into_chunks)[0], hash_shingles)
        )
        return F.slice(
            padded_hashes, 1, ceil(last_start(encoded) / _CHARACTER_BYTES).cast("int")
        )

    def _spelled_out(self, lines: DataFrame) -> DataFrame:
        """Encode each line as ``letters``, one byte per character, with a shingle starting every ``step`` bytes.

        A repetitive line is replaced by its concatenated distinct shingles. Its length would otherwise overestimate
        the number of distinct hashes, and its nearly empty bands would collide with those of unrelated lines.
        """
        line, width = col("line"), self.shingle_chars
        with_step = lines.withColumn(
            "step", explode(array(when(_is_repetitive(line), width).otherwise(1)))
        )
        distinct_shingles = array_distinct(
            regexp_extract_all(line, lit(f"(?s)(?=(.{{{width}}}))."))
        )
        with_text = with_step.withColumn(
            "text",
            when(col("step") > 1, concat_ws("", distinct_shingles)).otherwise(line),
        )
        return _with_char_bytes(with_text).select("line_id", "step", "letters")


def _is_repetitive(line: Column) -> Column:
    """Return whether a line looks repetitive. Works on bytes because Spark indexes strings in linear time."""
    line_bytes = line.cast("binary")

    def is_repeat(fraction: float) -> Column:
        end = (octet_length(line) * fraction).cast("int")
        prefix = substring(line_bytes, lit(1), end - 1).cast("string")
        return prefix.contains(
            substring(line_bytes, end - _PROBE_BYTES + 1, lit(_PROBE_BYTES)).cast(
                "string"
            )
        )

    # Two matches need at least one before the last probe, so its search (the longest) can be short-circuited.
    repeats = [
        is_repeat(fraction).cast("int") for fraction in _REPETITION_PROBE_POSITIONS
    ]
    return (sum(repeats[:-1]) > 0) & (sum(repeats) > 1)


def _with_char_bytes(df: DataFrame) -> DataFrame:
    """Add ``letters``, the last UTF-8 byte of each character of ``text``.

    Equal shingles stay equal, and different ones rarely collide. Accented Western European letters share the
    same leading byte, which allows a fast path that avoids the regular expression for most texts.
    """
    text, n_chars = col("text"), col("n_chars")
    fast_path = when(
        octet_length(text) > n_chars, replace(text, lit(b"\xc3").cast("string"))
    ).otherwise(text)
    with_fast_path = df.withColumn("n_chars", length(text)).withColumn(
        "western", fast_path.cast("binary")
    )
    latin1_text = decode(text.cast("binary"), "ISO-8859-1")
    fallback = encode(
        regexp_replace(latin1_text, r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])", ""),
        "ISO-8859-1",
    )
    return with_fast_path.withColumn(
        "letters",
        when(length("western") == n_chars, col("western")).otherwise(fallback),
    )

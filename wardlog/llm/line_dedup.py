"""Remove near-duplicate lines across the whole corpus.

Exact duplicates are merged first. Distinct lines that share a MinHash LSH bucket are candidates. Candidate
pairs verified by exact Jaccard similarity become edges, and union-find computes the connected components.

The pairs in a bucket are never enumerated. Each member is compared with the bucket's most frequent line, its
*pivot*, which resolves a cluster of near duplicates in linear time. Lines left outside the main cluster are
then compared with the pivot's other lines in blocks of bounded size, so no candidate edge is missed.

:class:`LineSimilarity` uses only DataFrame functions. ``line_arrays.ArrayLineSimilarity`` hashes and
compares the shingles in NumPy instead, using much less CPU; Spark does the rest in both cases.

Lines are identified by a 64-bit hash: among 10**11 distinct lines, one in 10**8 collides with another.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    first,
    get,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    ltrim,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardlog.cluster.scratch import Staged, stage
from wardlog.cluster.session import configured
from wardlog.llm.corpus import select_texts
from wardlog.llm.line_minhash import LineSimilarity
from wardlog.llm.union_find import find_roots, union_find
from wardlog.operators.frames import with_columns_evaluated_once
from wardlog.operators.joins import explode_salts, lookup_join, hash_salt

BLOCK_CHARS = 1 << 18

# Hot buckets are detected from a sample of the documents. The sample only affects skew handling, not results.
_SAMPLE_ONE_IN = 100
_HOT_BUCKET_MIN_LINES = 3
_MAX_HOT_BUCKETS = 100_000

# Every step is materialized to a table, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Those tables hold hashes and distinct lines, which do not benefit from dictionary encoding.
_NO_DICTIONARY_ENCODING = {"parquet.enable.dictionary": "false"}


def line_components(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return one row per distinct non-blank line, with its ``line_id``, ``component`` and ``copies``.

    ``doc_id`` and the zero-based ``line_no`` locate its first occurrence. ``line_id`` is the line's xxhash64,
    and a component is identified by its smallest ``line_id``. Lines are split on ``\\n`` and are not normalized.
    """
    singletons, grouped = _split_singleton_and_grouped_lines(docs, similarity)
    return singletons.unionByName(grouped).select(
        "line_id", "component", "copies", "first.*"
    )


def drop_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` for each row of ``docs``.

    Keeps the first line of each component, ordered by ``doc_id`` and line number. Blank lines are always kept,
    and an empty text counts as one blank line. Duplicate input rows produce identical output rows.
    """
    singletons, grouped = _split_singleton_and_grouped_lines(docs, similarity)
    representatives = (
        grouped.groupBy("component")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    kept_positions = representatives.union(singletons.select("first.*"))
    kept_by_doc = kept_positions.groupBy("doc_id").agg(
        array_distinct(collect_list("line_no")).alias("kept")
    )

    split_docs = with_columns_evaluated_once(
        select_texts(docs).join(kept_by_doc, "doc_id", "left"),
        lines=split("text", "\n"),
    )
    blank_line_nos = transform(
        "lines", lambda line, line_no: when(_is_blank(line), line_no)
    )
    kept_line_nos = sort_array(
        concat(coalesce("kept", array().cast("array<int>")), blank_line_nos)
    )
    kept_lines = array_compact(
        transform(kept_line_nos, lambda line_no: get("lines", line_no))
    )
    return with_columns_evaluated_once(split_docs, staying=kept_lines).select(
        "doc_id",
        concat_ws("\n", "staying").alias("text"),
        size("lines").cast("long").alias("n_lines"),
        (size("lines") - size("staying")).cast("long").alias("n_removed"),
    )


def _split_singleton_and_grouped_lines(
    docs: DataFrame, similarity: LineSimilarity
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct lines that share no bucket (the majority) and the rest, both with a ``component``."""
    with configured(docs.sparkSession, _SHUFFLE_CLEANUP_CONF | _NO_DICTIONARY_ENCODING):
        lines = _distinct_lines(docs)
        bucket_members = _filter_shared_buckets(
            similarity.buckets(lines), _find_hot_buckets(docs, similarity)
        )
        staged_lines = stage(_with_buckets(lines, bucket_members)).select(
            "*", col("line_id").alias("component")
        )
        candidates = staged_lines.where(col("is_candidate"))
        pivot_pairs = _assign_pivots(candidates.rows)
        pivot_forest = union_find(
            similarity.links_to_pivots(_with_pivot_lines(pivot_pairs, candidates))
        )
        component_forest = union_find(
            similarity.links_among(_build_comparison_groups(pivot_pairs, pivot_forest))
        )
        unmerged = candidates.select("line_id", "first", "copies", "component")
        grouped = stage(
            find_roots(
                find_roots(unmerged, "component", pivot_forest),
                "component",
                component_forest,
            )
        ).rows
    return (
        staged_lines.rows.where(~col("is_candidate")).select(grouped.columns),
        grouped,
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(" \t\r\f\v")) == ""


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = select_texts(docs).select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.where(~_is_blank(col("line"))).withColumn("line_id", xxhash64("line"))


def _distinct_lines(docs: DataFrame) -> DataFrame:
    """Return each distinct ``line`` with its ``line_id``, ``first`` occurrence and number of ``copies``."""
    lines = (
        _explode_lines(docs)
        .groupBy("line_id")
        .agg(
            F.min(struct("doc_id", "line_no")).alias("first"),
            count("*").alias("copies"),
            first("line").alias("line"),
        )
    )
    # Always true. Prevents column pruning from differing between consumers in a query, so they reuse one shuffle.
    return lines.where(isnotnull("first") & (col("copies") > 0))


def _find_hot_buckets(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return the largest buckets in a sample, few enough to broadcast. Each is guaranteed to hold multiple lines."""
    sample = select_texts(docs).where(hash_salt(lit(_SAMPLE_ONE_IN), "doc_id") == 0)
    bucket_sizes = similarity.buckets(_distinct_lines(sample)).groupBy("bucket").count()
    hot_buckets = (
        bucket_sizes.where(col("count") >= _HOT_BUCKET_MIN_LINES)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_BUCKETS)
    )
    return stage(hot_buckets.select("bucket")).rows


def _filter_shared_buckets(buckets: DataFrame, hot_buckets: DataFrame) -> DataFrame:
    """Keep the rows of buckets that hold multiple lines, using a single shuffle.

    Rows in ``hot_buckets`` need no count. Their bucket is salted by XOR with ``line_id`` to spread them
    across all tasks in the shuffle, and a second XOR restores the original bucket.
    """
    flagged = buckets.join(
        broadcast(hot_buckets.withColumn("is_crowded", lit(True))), "bucket", "left"
    )
    xor_bucket = col("bucket").bitwiseXOR(
        when(col("is_crowded"), col("line_id")).otherwise(0)
    )
    counted = flagged.withColumn("bucket", xor_bucket).withColumn(
        "size", count("*").over(Window.partitionBy("bucket"))
    )
    return counted.where(col("is_crowded") | (col("size") > 1)).select(
        "line_id", xor_bucket.alias("bucket")
    )


def _with_buckets(lines: DataFrame, bucket_members: DataFrame) -> DataFrame:
    """Add each line's shared ``buckets`` and set ``is_candidate`` if it has any. Only candidates keep their text."""
    shared_buckets = bucket_members.groupBy("line_id").agg(
        collect_list("bucket").alias("buckets")
    )
    flagged = lines.join(shared_buckets, "line_id", "left").withColumn(
        "is_candidate", isnotnull("buckets")
    )
    return flagged.withColumn("line", when(col("is_candidate"), col("line")))


def _assign_pivots(candidates: DataFrame) -> Staged:
    """Pair each line (``line_id``, ``line``) with every distinct ``pivot`` of its buckets, excluding itself."""
    bucket_members = stage(
        candidates.select("line_id", "copies", explode("buckets").alias("bucket"))
    )
    pivots = bucket_members.rows.groupBy("bucket").agg(
        F.max(struct("copies", "line_id"))["line_id"].alias("pivot")
    )
    pairs = lookup_join(bucket_members, pivots, ["bucket"]).where(
        col("line_id") != col("pivot")
    )
    return stage(
        pairs.select("line_id", "pivot")
        .distinct()
        .join(candidates.select("line_id", "line"), "line_id")
    )


def _with_pivot_lines(pivot_pairs: Staged, candidates: Staged) -> DataFrame:
    pivot_lines = candidates.select(
        col("line_id").alias("pivot"), col("line").alias("pivot_line")
    )
    return lookup_join(pivot_pairs, pivot_lines, ["pivot"])


def _build_comparison_groups(pivot_pairs: Staged, forest: Staged) -> DataFrame:
    """Build groups of ``lines`` so that each outsider shares a group with every other line assigned to its pivot.

    An outsider is a line outside the largest component among its pivot's lines. Those lines are salted into
    blocks of about :data:`BLOCK_CHARS`, with the outsiders in the first blocks. A group holds at most two blocks.
    """
    labelled = stage(
        find_roots(
            pivot_pairs.select("*", col("line_id").alias("component")),
            "component",
            forest,
        )
    )
    total_chars = F.sum("chars")
    largest_component = F.max(struct("chars", "component"))
    block_counts = (
        labelled.rows.groupBy("pivot", "component")
        .agg(F.sum(length("line")).alias("chars"))
        .groupBy("pivot")
        .agg(
            largest_component["component"].alias("largest"),
            ceil(total_chars / BLOCK_CHARS).alias("blocks"),
            ceil((total_chars - largest_component["chars"]) / BLOCK_CHARS).alias(
                "outer_blocks"
            ),
        )
        .where(col("outer_blocks") > 0)
    )
    is_outsider = col("component") != col("largest")
    own_block = hash_salt(
        when(is_outsider, col("outer_blocks")).otherwise(col("blocks")), "line_id"
    )
    paired_block = explode_salts(
        when(is_outsider, col("blocks")).otherwise(col("outer_blocks"))
    )
    return (
        lookup_join(labelled, block_counts, ["pivot"])
        .withColumn("away", paired_block)
        .groupBy(
            "pivot",
            least(own_block, "away").alias("block"),
            greatest(own_block, "away").alias("other_block"),
        )
        .agg(
            collect_list(
                struct(is_outsider.alias("is_outsider"), "component", "line")
            ).alias("lines")
        )
    )

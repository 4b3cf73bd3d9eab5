"""Set-similarity self-join by prefix filtering (Bayardo et al., 2007; Xiao et al., 2008).

Sets are stored as one row per item throughout and are never collected into arrays, whatever their size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, greatest, least, lit, xxhash64

from wardlog.cluster.scratch import stage
from wardlog.operators.joins import explode_salts, lookup_join, hash_salt, tile_count
from wardlog.operators.timeline import with_running_totals

_SLICES_PER_FREQUENCY = 256


def find_similar_sets(
    items_df: DataFrame, threshold: Fraction, min_size: int
) -> DataFrame:
    """Find all pairs of owners whose sets have a Jaccard similarity of at least ``threshold``.

    ``items_df`` holds distinct (``owner``, ``item``) rows; sets smaller than ``min_size`` are excluded.
    Returns ``owner_a`` < ``owner_b``, the number of ``shared`` items and the ``similarity``.
    Identical sets are deduplicated to one representative owner (the ``model`` column) before the search.
    """
    items_df = stage(items_df).rows
    fingerprints_df = stage(
        _fingerprint_sets(items_df).where(col("size") >= min_size)
    ).rows
    representatives = stage(
        fingerprints_df.groupBy("fingerprint", "size").agg(
            F.min("owner").alias("model"), count("*").alias("copies")
        )
    )
    set_items_df = lookup_join(
        items_df.withColumnRenamed("owner", "model"),
        representatives.select("model", "size", "copies"),
        ["model"],
    )
    frequencies_df = set_items_df.groupBy("item").agg(count("*").alias("frequency"))
    set_items_df = stage(lookup_join(set_items_df, frequencies_df, ["item"])).rows

    similar_pairs_df = _verify_candidate_pairs(
        _generate_candidate_pairs(set_items_df, threshold), set_items_df, threshold
    )
    identical_pairs_df = representatives.rows.where(col("copies") > 1).select(
        *(
            col(name).alias(f"{name}_{side}")
            for name in ("model", "copies")
            for side in "ab"
        ),
        col("size").alias("shared"),
        lit(1.0).alias("similarity"),
    )
    members_df = lookup_join(fingerprints_df, representatives, ["fingerprint", "size"])
    return _expand_to_owner_pairs(
        similar_pairs_df.unionByName(identical_pairs_df), members_df
    )


def _fingerprint_sets(items_df: DataFrame) -> DataFrame:
    """Return each owner's set size and an order-independent 128-bit fingerprint of its items."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), "item").cast("decimal(28, 0)")) for seed in (1, 2)
    )
    return items_df.groupBy("owner").agg(
        count("*").alias("size"), concat_ws(":", *hash_sums).alias("fingerprint")
    )


def _meets_threshold(
    overlap: Column, union_size: Column, threshold: Fraction
) -> Column:
    return overlap * threshold.denominator >= union_size * threshold.numerator


def _generate_candidate_pairs(
    set_items_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of sets whose prefixes (rarest items) overlap, a necessary condition for similarity.

    Items common to all sets sort last, so the prefix filter normally drops them. When an item does
    appear in many prefixes, its quadratic self-join is split into tiles that run as separate tasks.
    """
    bucketed_df = set_items_df.withColumn(
        "slot", hash_salt(lit(_SLICES_PER_FREQUENCY), "item")
    )
    ranked_df = with_running_totals(
        bucketed_df,
        ["model"],
        ["item"],
        col("frequency") * _SLICES_PER_FREQUENCY + col("slot"),
        position=lit(1),
    ).withColumn("rest", col("size") - col("position") + 1)
    in_prefix = _meets_threshold(col("rest"), col("size"), threshold)
    prefixes_df = stage(ranked_df.where(in_prefix & (col("frequency") > 1))).rows

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return prefixes_df.select(
            "item",
            hash_salt(tile_count("frequency"), "model").alias(f"tile_{side}"),
            explode_salts(tile_count("frequency")).alias(f"tile_{other_side}"),
            *(
                col(name).alias(f"{name}_{side}")
                for name in ("model", "size", "copies", "rest")
            ),
        )

    max_overlap = least("rest_a", "rest_b")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["item", "tile_a", "tile_b"])
        .where(col("model_a") < col("model_b"))
        .where(
            _meets_threshold(
                max_overlap, col("size_a") + col("size_b") - max_overlap, threshold
            )
        )
        .select("model_a", "model_b", "size_a", "size_b", "copies_a", "copies_b")
        .distinct()
    )


def _verify_candidate_pairs(
    candidates_df: DataFrame, set_items_df: DataFrame, threshold: Fraction
) -> DataFrame:
    def select_items(key_alias: str) -> DataFrame:
        return set_items_df.select(col("model").alias(key_alias), "item")

    union_size = col("size_a") + col("size_b") - col("shared")
    return (
        candidates_df.join(select_items("model_a"), "model_a")
        .join(select_items("model_b"), ["model_b", "item"])
        .groupBy(candidates_df.columns)
        .agg(count("*").alias("shared"))
        .where(_meets_threshold(col("shared"), union_size, threshold))
        .withColumn("similarity", col("shared") / union_size)
        .drop("size_a", "size_b")
    )


def _expand_to_owner_pairs(
    representative_pairs_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Expand each representative to all owners of the same set, tiling the joins to avoid skew."""
    pairs_df = representative_pairs_df
    for side in "ab":
        owners_df = members_df.select(
            col("model").alias(f"model_{side}"),
            hash_salt(tile_count("copies"), "owner").alias("tile"),
            col("owner").alias(side),
        )
        tiled_df = pairs_df.withColumn(
            "tile", explode_salts(tile_count(f"copies_{side}"))
        )
        pairs_df = tiled_df.join(owners_df, [f"model_{side}", "tile"])
    return pairs_df.where(
        (col("model_a") != col("model_b")) | (col("a") < col("b"))
    ).select(
        least("a", "b").alias("owner_a"),
        greatest("a", "b").alias("owner_b"),
        "shared",
        "similarity",
    )

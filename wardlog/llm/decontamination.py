"""Detect benchmark contamination in training documents using a positional index of the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_sort,
    coalesce,
    collect_set,
    greatest,
    lit,
    struct,
)

from wardlog.llm.corpus import exclude_by_ids
from wardlog.llm.positional_index import index_and_search, indexed_documents, search


def compute_contamination(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Index ``docs`` for a single search and return the same result as :func:`compute_contamination_from_index`."""
    return _add_hit_counts(*index_and_search(docs, items, window, slop))


def compute_contamination_from_index(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` for each indexed row.

    ``n_hit`` counts the words covered by any match, as defined by :func:`~wardlog.llm.positional_index.search`.
    ``item_ids`` holds the distinct ids of the matching items, sorted as strings. An item with a null id counts
    towards ``n_hit`` but is not listed. Empty text has zero words, and empty ``items`` produces no hits.
    """
    return _add_hit_counts(indexed_documents(index), search(index, items, window, slop))


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that match no benchmark item."""
    _, matches = index_and_search(docs, items, window, slop)
    return exclude_by_ids(docs, matches)


def _add_hit_counts(docs: DataFrame, matches: DataFrame) -> DataFrame:
    spans = array_sort(collect_set(struct("start", "end")))
    hits = matches.groupBy("doc_id").agg(
        _count_covered_words(spans).alias("n_hit"),
        array_sort(collect_set("item_id")).alias("item_ids"),
    )
    docs_with_hits = docs.join(hits, "doc_id", "left").fillna({"n_hit": 0})
    return docs_with_hits.withColumn(
        "item_ids", coalesce("item_ids", array().cast("array<string>"))
    )


def _count_covered_words(spans: Column) -> Column:
    """Count the words covered by the union of the sorted ``spans``."""

    def build_state(word_count: Column, max_end: Column) -> Column:
        return struct(
            word_count.cast("long").alias("words"),
            max_end.cast("long").alias("reached"),
        )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reached"], span["end"])
        return build_state(
            acc["words"] + max_end - greatest(acc["reached"], span["start"]), max_end
        )

    return aggregate(spans, build_state(lit(0), lit(0)), merge_span)["words"]

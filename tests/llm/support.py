"""Helpers for building small test corpora."""

import random
from string import ascii_lowercase

from pyspark.sql.functions import lit

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "bucket component_id copies features fingerprint fold hash host ids kept label line line_id listed n_tokens "
    "n_words node path possible_hit posteriors rate score segment shard start term _block _salt"
).split()


def create_documents_df(spark, records, schema="doc_id BIGINT, text STRING"):
    """Create a three-partition DataFrame with extra columns whose names collide with internal ones.

    Each record is either a complete row tuple or a text, which gets its zero-based index as its id.
    """
    records = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(records)
    ]
    return add_conflicting_columns(create_df(spark, schema, records).repartition(3))


def add_conflicting_columns(df):
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def random_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9))) for _ in range(count)
    ]


def random_text(
    rng: random.Random, count: int, vocabulary: list[str] | None = None
) -> str:
    return " ".join(
        rng.choices(vocabulary, k=count) if vocabulary else random_words(rng, count)
    )


def make_edge_case_rows(first_id: int, long_words: int = 100_000) -> list[tuple]:
    """Return rows covering null, empty, blank, non-ASCII and very long text, duplicate text and rows, and a null id."""
    long_text = random_text(
        random.Random(first_id), long_words, random_words(random.Random(0), 5000)
    )
    unicode_text = "Ünï\u00a0cödé  😀 İ\u2003x\n\n中文 a\x00b"
    texts = [None, "", " \n\t\v\f\r ", unicode_text, long_text, "a tie", "a tie"]
    return [
        *enumerate(texts, first_id),
        (first_id + len(texts) - 1, "a tie"),
        (None, "nobody's text"),
    ]


def normalize_records(records) -> list[tuple]:
    """Drop rows with a null id and replace null text with an empty string."""
    return [
        (doc_id, text or "", *rest)
        for doc_id, text, *rest in records
        if doc_id is not None
    ]


def runs_python(result) -> bool:
    physical_plan = result._jdf.queryExecution().executedPlan().toString()
    return any(keyword in physical_plan for keyword in ("Python", "Pandas", "Arrow"))


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(component) for node, component in components.items()}

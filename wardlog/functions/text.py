"""String column helpers with exact, ASCII-only semantics."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    lit,
    nullif,
    sha2,
    substring_index,
    to_json,
    translate,
)


def is_non_empty(col_name: str) -> Column:
    """Return a predicate matching strings that are neither null nor empty."""
    return col(col_name) != ""


def null_if_empty(col_name: str) -> Column:
    """Return the column with empty strings replaced by null."""
    return nullif(col(col_name), lit(""))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters only. ``upper`` could make distinct non-ASCII names collide."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def extract_executable(command: Column | str) -> Column:
    """Extract the executable from a command line: everything before the first space."""
    return substring_index(command, " ", 1)


def stable_id(*columns: Column | str) -> Column:
    """Return a deterministic SHA-256 hash of ``columns``. JSON encoding keeps value boundaries unambiguous."""
    string_cols = [
        (col(column) if isinstance(column, str) else column).cast("string")
        for column in columns
    ]
    return sha2(to_json(array(*string_cols)), 256)

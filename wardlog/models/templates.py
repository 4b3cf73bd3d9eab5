"""Mine message templates from log lines that match no known pattern.

Lines are partitioned iteratively, much as in IPLoM (Makanju et al., 2009): first by program and
punctuation, then by the low-cardinality token positions within a partition. Every step is an
aggregation, so a template that covers most of the log does not cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    get,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from wardlog.cluster.scratch import stage
from wardlog.operators.frames import with_columns_evaluated_once
from wardlog.operators.joins import lookup_join
from wardlog.parsing import sshd
from wardlog.parsing.envelope import deduplicate_lines
from wardlog.parsing.shapes import IP, NAME, TIMESTAMP
from wardlog.parsing.syslog import STRICT, Dialect, match_patterns

WILDCARD = "<*>"

_HEADER_PATTERN = rf"\A(?:<\d+>)?{TIMESTAMP} {NAME} ([^\s\[:]+)(?:\[\d*\])?:? *"
_WORD_CHARACTER = r"[\p{L}\p{N}_.@/-]"
_MASKS = {"<ip>": IP, "<num>": r"[0-9a-f]{8,}+|\d++(?:\.\d++)?"}
_TOKEN_PATTERN = rf"(?s){'|'.join(_MASKS)}|{_WORD_CHARACTER}++|."

# Thresholds for treating a position as constant: maximum distinct tokens and minimum average lines per token.
_MAX_DISTINCT_TOKENS = 3
_MIN_SUPPORT = 5


def unparsed_lines(raw_df: DataFrame, dialect: Dialect = STRICT) -> DataFrame:
    """Return the deduplicated raw lines that match no sshd or sudo pattern, excluding noise."""
    patterns = (*(line_class.shape for line_class in sshd.LINE_CLASSES), dialect.sudo)
    is_unparsed = least(lit(True), *(pattern.failed() for pattern in patterns))
    lines_df = match_patterns(deduplicate_lines(raw_df), dialect)
    return lines_df.where(is_unparsed & dialect.noise_reason().isNull())


def mine_templates(lines_df: DataFrame) -> DataFrame:
    """Return one row per ``program`` and ``template``, counting each input line exactly once.

    ``envelope_failures`` counts the lines that need a more permissive envelope parser before any
    new pattern could match them. ``example`` is the message of the template's first line.
    """
    templates_df = stage(_group_by_masked_text(lines_df)).rows
    templates_df = _unmask_constant_tokens(templates_df, at_least_one=True)
    templates_df = _unmask_constant_tokens(templates_df, at_least_one=False)
    return templates_df.groupBy(
        "program", array_join("template", "").alias("template")
    ).agg(
        F.sum("line_count").alias("line_count"),
        F.sum("envelope_failures").alias("envelope_failures"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("first")["line_id"].alias("example_line_id"),
        F.min("first")["message"].alias("example"),
    )


def _group_by_masked_text(lines_df: DataFrame) -> DataFrame:
    """Group lines by program and masked text, adding ``tokens`` and a ``template`` with every word wildcarded."""
    message = coalesce("message", lit(""))
    text = regexp_replace(regexp_replace(message, _HEADER_PATTERN, ""), r"\s+", " ")
    for mask, pattern in _MASKS.items():
        text = regexp_replace(
            text, rf"(?<!{_WORD_CHARACTER})(?:{pattern})(?![\w@/-]|\.\w)", mask
        )

    def mask_word(token: Column) -> Column:
        return when(token.rlike(rf"\A{_WORD_CHARACTER}"), WILDCARD).otherwise(token)

    program = regexp_extract(message, _HEADER_PATTERN, 1)
    grouped_df = lines_df.groupBy(
        program.alias("program"), trim(text).alias("text")
    ).agg(
        count("*").alias("line_count"),
        count_if("parse_failed").alias("envelope_failures"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
        F.min(struct("line_id", "message")).alias("first"),
    )
    tokenized_df = with_columns_evaluated_once(
        grouped_df, tokens=regexp_extract_all("text", lit(_TOKEN_PATTERN), 0)
    )
    return tokenized_df.withColumn("template", transform("tokens", mask_word)).drop(
        "text"
    )


def _unmask_constant_tokens(templates_df: DataFrame, at_least_one: bool) -> DataFrame:
    """Restore the original tokens at the low-cardinality positions of each template.

    If there is no such position, several templates share the same punctuation. ``at_least_one``
    then splits them on the position with the lowest cardinality.
    """
    keyed_df = templates_df.withColumn("partition", xxhash64("program", "template"))
    cardinality = col("variety")
    position_stats_df = (
        keyed_df.select(
            "partition", "line_count", posexplode(arrays_zip("template", "tokens"))
        )
        .where(col("col.template") == WILDCARD)
        .groupBy("partition", "pos")
        .agg(
            count_distinct("col.tokens").alias("variety"),
            F.sum("line_count").alias("support"),
        )
        .where((cardinality == 1) | (col("support") >= _MIN_SUPPORT * cardinality))
    )
    constant_positions = collect_set(
        when(cardinality <= _MAX_DISTINCT_TOKENS, col("pos"))
    )
    if at_least_one:
        constant_positions = array_append(
            constant_positions, F.min(struct(cardinality, "pos"))["pos"]
        )

    def unmask_token(token: Column, position: Column) -> Column:
        is_constant = array_contains("fixed", position)
        return when(is_constant, get("tokens", position)).otherwise(token)

    positions_df = position_stats_df.groupBy("partition").agg(
        constant_positions.alias("fixed")
    )
    joined_df = lookup_join(keyed_df, positions_df, ["partition"], "left")
    return joined_df.withColumn("template", transform("template", unmask_token)).drop(
        "partition", "fixed"
    )

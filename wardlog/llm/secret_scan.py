"""Detect credentials in text: a high-recall regex finds candidates and a random forest filters false positives.

Scanning uses only built-in DataFrame functions. The fitted trees are converted to a column expression.
"""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    greatest,
    inline,
    isnotnull,
    left,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from wardlog.cluster.scratch import create_scratch_dir, stage
from wardlog.llm.corpus import hash_sample, select_texts
from wardlog.operators.frames import with_columns_evaluated_once

MAX_TRAINING_ROWS = 20_000
CONTEXT_CHARS = 48

# Words that are common in identifiers and placeholders but rare in randomly generated keys.
DICTIONARY = (
    "access account admin api app auth build cache change class client code config content create data default "
    "demo dev dummy enter env error example fake false file get handler here host http index input insert item "
    "key list local main manager model name new none null number object password path placeholder project "
    "redacted release replace request response result sample secret server service set string table test text "
    "the this time todo token true type update user value version view with your"
).split()

_MIN_CANDIDATE_CHARS = 8
_KEY_CHAR_PATTERN = "[A-Za-z0-9_+/-]"
_CANDIDATE_PATTERNS = (
    # A PEM private key.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    # A quoted value in an assignment.
    rf"""(?<=[=:] ?["'])[^\s"']{{{_MIN_CANDIDATE_CHARS},}}+""",
    # A long token with a digit or mixed case, followed by up to two dot-separated parts.
    rf"(?<!{_KEY_CHAR_PATTERN})(?={_KEY_CHAR_PATTERN}{{16}})(?={_KEY_CHAR_PATTERN}*?(?:[0-9]|[a-z][A-Z])|A[KS]IA)"
    rf"{_KEY_CHAR_PATTERN}++(?:\.[A-Za-z0-9_-]{{10,}}+){{0,2}}(?:==?(?![^\s,;.]))?",
    # An unquoted value in an assignment, or the password in a URL.
    rf"""(?<=[=:] ?)[^\s"'<>,;@&/]{{{_MIN_CANDIDATE_CHARS},}}+""",
)
# The two leading lookarounds cheaply reject most positions.
_CANDIDATE_REGEX = rf"(?<![A-Za-z0-9])(?=\S{{{_MIN_CANDIDATE_CHARS}}})(?:{'|'.join(_CANDIDATE_PATTERNS)})"

# Publicly documented key and token prefixes.
_KEY_PREFIX_PATTERN = r"\A(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|eyJ|-----BEGIN)"
# Patterns for context features, matched against the file path or the text around a candidate.
_PATH_HINTS = {
    "in_example": r"(?<![a-z])(?:test|spec|fixture|mock|example|sample|doc)s?(?![a-z])",
    "in_lock_file": r"lock|\.sum\z|checksums|vendor/",
    "in_configuration": r"\.env|conf|credentials|secrets|settings|\.(?:ya?ml|ini|properties|pem)\z",
}
_CREDENTIAL_WORDS = r"secret|token|passw|pwd|key|credential|auth(?!or\b)|bearer"
_IDENTIFIER_WORDS = r"(?<![a-z])(?:sha\d*|md5|hash|checksum|digest|commit|revision|etag|uuid|id|version)(?![a-z])"
_EXAMPLE_WORDS = (
    r"(?<![a-z@.])(?:example|sample|dummy|fake|placeholder)(?![a-z]|\.[a-z])"
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SecretModel:
    """A random forest stored as one SQL expression per tree, with the dictionary used in training."""

    trees: tuple[str, ...]
    dictionary: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add ``score``, the mean prediction across trees, and ``is_secret``, true when ``score >= 0.5``."""
        features_df = with_columns_evaluated_once(
            findings, _features=array(*_feature_columns(self.dictionary).values())
        )
        # Inside a higher-order function the trees are interpreted, so codegen does not emit one oversized method.
        vote_sum = aggregate(
            array(*map(expr, self.trees)), lit(0.0), lambda acc, vote: acc + vote
        )
        scored_df = with_columns_evaluated_once(
            features_df, score=vote_sum / len(self.trees)
        ).drop("_features")
        return scored_df.withColumn("is_secret", col("score") >= 0.5)


def find_candidates(docs: DataFrame, path: Column | str | None = None) -> DataFrame:
    """Extract all candidate credentials from the documents.

    Each row has ``doc_id``, the document's ``path``, the ``candidate``, its code-point offsets ``start`` and
    ``end`` (exclusive), and the context ``before`` and ``after`` it. Duplicate input rows are ignored.
    """
    path_col = (
        (col(path) if isinstance(path, str) else lit(path)).cast("string").alias("path")
    )
    matches_df = with_columns_evaluated_once(
        select_texts(docs, path_col),
        found=regexp_extract_all("text", lit(_CANDIDATE_REGEX), 0),
    )
    split_df = with_columns_evaluated_once(
        matches_df.where(size("found") > 0), gaps=split("text", _CANDIDATE_REGEX)
    )

    def add_context(candidate: Column, index: Column) -> Column:
        prev_gap = col("gaps")[index]
        next_gap = col("gaps")[index + 1]
        return struct(
            index.alias("place"),
            candidate.alias("candidate"),
            (F.length(prev_gap) + F.length(candidate)).alias("advance"),
            right(prev_gap, lit(CONTEXT_CHARS)).alias("before"),
            left(next_gap, lit(CONTEXT_CHARS)).alias("after"),
        )

    version = xxhash64("text", "path").alias("version")
    candidates_df = split_df.select(
        "doc_id", "path", version, inline(transform("found", add_context))
    ).distinct()
    doc_window = Window.partitionBy("doc_id", "version").orderBy("place")
    end = F.sum("advance").over(doc_window)
    lookback_window = doc_window.rowsBetween(-CONTEXT_CHARS // _MIN_CANDIDATE_CHARS, -1)
    before = concat_ws(
        "", collect_list(concat("before", "candidate")).over(lookback_window), "before"
    )
    return candidates_df.select(
        "doc_id",
        "path",
        "candidate",
        (end - F.length("candidate")).alias("start"),
        end.alias("end"),
        right(before, lit(CONTEXT_CHARS)).alias("before"),
        "after",
    )


def fit_secret_model(
    findings: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    dictionary: Sequence[str] = DICTIONARY,
) -> SecretModel:
    """Train the classifier on a hash-based sample of at most ``max_rows`` distinct labelled findings.

    ``findings`` has ``candidate``, ``path``, ``before`` and ``after``, with nulls treated as empty strings,
    and the label ``is_secret``. Unlabelled rows are ignored. With no labelled rows, false positives cannot
    be identified, so a warning is logged and the model classifies every candidate as a secret.
    """
    columns = [
        "candidate",
        "path",
        "before",
        "after",
        col("is_secret").cast("int").alias("label"),
    ]
    labelled_df = findings.select(*columns).where(isnotnull("label")).distinct()
    features = _feature_columns(dictionary)
    with hash_sample(labelled_df, labelled_df.columns, max_rows) as sample_df:
        if sample_df.isEmpty():
            _log.warning(
                "there are no labelled findings, so every candidate counts as a secret"
            )
            return SecretModel(("1.0D",), tuple(dictionary))
        staged_examples = stage(
            sample_df.withColumns(features).select("label", *features)
        )
    with staged_examples as train_df:
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(train_df)
        forest = RandomForestClassifier(numTrees=24, maxDepth=8, seed=1).fit(
            assembled_df
        )
    return SecretModel(_forest_to_sql(findings.sparkSession, forest), tuple(dictionary))


def scan(
    docs: DataFrame, model: SecretModel, path: Column | str | None = None
) -> DataFrame:
    """Return one row per candidate: ``doc_id``, ``start``, ``end``, ``preview``, ``score`` and ``is_secret``.

    The preview contains only the first four characters, so the report does not leak credentials. Documents
    with no candidates, including empty ones, produce no rows. A null path matches no path features.
    """
    scored_df = model.score(stage(find_candidates(docs, path)).rows)
    preview = left("candidate", lit(4)).alias("preview")
    return scored_df.select("doc_id", "start", "end", preview, "score", "is_secret")


def _feature_columns(dictionary: Sequence[str]) -> dict[str, Column]:
    candidate, path, before, after = (
        coalesce(name, lit("")) for name in ("candidate", "path", "before", "after")
    )
    length = F.length(candidate)
    before = lower(before)
    preceding_word = regexp_extract(before, r"([a-z0-9_-]*)[^a-z0-9_-]*\z", 1)
    dictionary_pattern = "|".join(
        map(re.escape, sorted(dictionary, key=len, reverse=True))
    )

    def normalize_by_length(char_count: Column) -> Column:
        return char_count / greatest(length, lit(1))

    def match_ratio(pattern: str) -> Column:
        return normalize_by_length(regexp_count(candidate, lit(pattern)))

    features = {
        "length": length,
        "class_transitions": match_ratio(
            "[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"
        ),
        "repeat_transitions": match_ratio(r"(.)(?=\1)"),
        "counting_transitions": match_ratio(
            "(?i)(?=012|123|234|345|456|567|678|789|abc|bcd|cde|def|xyz)"
        ),
        "digits": match_ratio("[0-9]"),
        "capitals": match_ratio("[A-Z]"),
        "separators": match_ratio("[_./-]"),
        "brackets": match_ratio(r"[<>{}()\[\]]"),
        "distinct_characters": size(array_distinct(split(candidate, ""))),
        "known_prefix": candidate.rlike(_KEY_PREFIX_PATTERN),
        "dictionary_coverage": normalize_by_length(
            length
            - F.length(regexp_replace(candidate, f"(?i){dictionary_pattern}", ""))
        ),
        **{name: lower(path).rlike(pattern) for name, pattern in _PATH_HINTS.items()},
        "is_assigned": before.rlike(r"""[=:]\s*["']?\z"""),
        "is_url_password": before.rlike(r"://[^\s/:]+:\z") & after.startswith("@"),
        "named_credential": preceding_word.rlike(_CREDENTIAL_WORDS),
        "near_credential": before.rlike(_CREDENTIAL_WORDS),
        "named_identifier": preceding_word.rlike(_IDENTIFIER_WORDS),
        "near_example": concat_ws(" ", before, lower(after)).rlike(_EXAMPLE_WORDS),
    }
    return {name: feature.cast("double") for name, feature in features.items()}


def _forest_to_sql(
    spark: SparkSession, forest: RandomForestClassificationModel
) -> tuple[str, ...]:
    """Convert each tree to a nested SQL ``IF`` expression, using the node table of the saved model."""
    scratch_dir = create_scratch_dir(spark, "forest")
    forest.save(f"{scratch_dir.path}/model")
    node_rows = (
        spark.read.parquet(f"{scratch_dir.path}/model/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    scratch_dir.remove()
    nodes = {(node.treeID, node.id): node for node in node_rows}

    def node_to_sql(tree_id: int, node_id: int) -> str:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return f"{sum(node.impurityStats[1:]) / max(sum(node.impurityStats), 1)!r}D"
        condition = f"_features[{node.split.featureIndex}] <= {node.split.leftCategoriesOrThreshold[0]!r}D"
        return f"IF({condition}, {node_to_sql(tree_id, node.leftChild)}, {node_to_sql(tree_id, node.rightChild)})"

    return tuple(node_to_sql(tree_id, 0) for tree_id in range(forest.getNumTrees))

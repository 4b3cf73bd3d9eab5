"""Classify URLs using host and path rules and a blocklist of any size, without Python workers."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    translate,
    when,
)

from wardlog.cluster.scratch import stage
from wardlog.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from wardlog.operators.frames import union_all
from wardlog.operators.joins import salted_join

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Host prefixes and suffixes that do not change the site: credentials, www, a trailing dot, default ports.
_HOST_STRIP_PATTERN = r"\A(?s:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
_PATH_STRIP_PATTERN = r"/(?:index\.(?:html?|php))?\z"
# Tracking query parameters, which do not affect page content.
_TRACKING_PARAM_PATTERN = (
    r"(?i)\A(?:utm_\w*|fbclid|gclid|msclkid|mc_cid|mc_eid|ref)(?:=|\z)"
)


@dataclass(frozen=True)
class Rule:
    """A rule that applies ``verdict`` to paths starting with ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased; empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``; empty if the URL has no host part."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    The scheme, credentials, ``www.``, default port, repeated or trailing slashes, index file, tracking
    parameters and fragment are removed, and the remaining query parameters are sorted.
    """
    host = regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    path = regexp_replace(
        regexp_replace(extract_path(url), "//+", "/"), _PATH_STRIP_PATTERN, ""
    )
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(array_sort(query_params), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Assign an allow or block ``verdict`` to each row of ``pages`` (``page_id``, ``url``).

    The longest matching ``rule`` takes precedence, with ties going to the first. If no rule matches, a
    page is blocked when its ``canonical_url`` equals that of a ``url`` in ``blocklist``. The result also
    includes ``host``, ``path`` and ``listed``.

    Pages are prefiltered with a Bloom filter of the blocklist, so only possible hits are shuffled. A
    salted hash join then removes false positives and handles skew from hot URLs. A URL that is null or
    lacks ``://`` has an empty host and path and is allowed. Duplicate pages are preserved, and other
    columns are ignored.
    """
    url = col("url").cast("string")
    canonical_url = canonicalize_url(url).alias("canonical_url")
    blocked_urls = stage(blocklist.select(canonical_url).dropna().distinct()).rows
    bloom = BlockedBloomFilter.of(
        blocked_urls, "canonical_url", max_bytes=max_filter_bytes
    )

    parsed = pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        canonical_url,
    )
    probed = stage(bloom.probe(parsed, "canonical_url"))
    lookup = blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash")
    joined = salted_join(
        probed.where(col("possible_hit")), lookup, ["canonical_url"], "left"
    )
    all_pages = union_all(joined, probed.rows.where(~col("possible_hit"))).fillna(
        {"listed": False}
    )

    matched_rule = _longest_matching_rule(rules)
    verdict = coalesce(
        matched_rule["verdict"], when(col("listed"), BLOCK).otherwise(ALLOW)
    )
    verdict_cols = [matched_rule["name"].alias("rule"), verdict.alias("verdict")]
    return all_pages.select(
        "page_id", "host", "path", *verdict_cols, "canonical_url", "listed"
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    def match_rule(rule: Rule) -> Column:
        rule_struct = struct(
            lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")
        )
        return when(rule.fits(col("host"), col("path")), rule_struct)

    longest_first = sorted(rules, key=lambda rule: -len(rule.name))
    return coalesce(
        *map(match_rule, longest_first),
        lit(None).cast("struct<name:string,verdict:string>"),
    )

"""Remote IP address analytics: activity profiles, network enrichment and analyst verdicts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    grouping,
    isnotnull,
    left,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    split,
    struct,
    substring_index,
    when,
)

from wardlog.analytics.windows import is_failed_logon, normalize_source_address
from wardlog.cluster.scratch import stage
from wardlog.functions.addresses import address_to_bits
from wardlog.functions.text import null_if_empty, is_non_empty
from wardlog.operators.frames import with_columns_evaluated_once, union_all
from wardlog.operators.joins import lookup_join
from wardlog.operators.ranking import first_per_key, last_per_key
from wardlog.parsing.sshd import is_failure, is_success

_TOKEN_CHAR_PATTERN = "[A-Za-z0-9.:]"
_NEVER_MATCH_PATTERN = "(?!)"


def build_address_profiles(events_df: DataFrame) -> DataFrame:
    """Return one row per address with first and last seen times, outcome, host and user counts, and top user.

    Grouping sets aggregate by (address, host) and (address, account) in a single scan.
    """
    count_conditions = {
        "line_count": lit(True),
        "failures": is_failure(),
        "successes": is_success(),
        "closes": col("conn_state") == "closed",
    }
    rhost = col("rhost")
    host = col("host")
    account = col("account")
    partial_agg_df = (
        events_df.where(is_non_empty("rhost"))
        .withColumn("account", null_if_empty("user_name"))
        .groupingSets([[rhost, host], [rhost, account]], rhost, host, account)
        .agg(
            (grouping(host) == 0).alias("by_host"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    top_user_sort_key = when(account.isNotNull(), struct(-col("line_count"), account))
    return partial_agg_df.groupBy("rhost").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(
            F.sum(when(col("by_host"), col(name))).alias(name)
            for name in count_conditions
        ),
        count(host).alias("host_count"),
        count(account).alias("user_count"),
        F.min(top_user_sort_key)["account"].alias("top_user"),
    )


def get_valid_networks(networks_df: DataFrame) -> DataFrame:
    """Return valid CIDR blocks with ``length`` and ``prefix``, keeping the lowest ``network_id`` per prefix."""
    well_formed_df = networks_df.where(col("cidr").rlike(r"\A[^/]+/\d+\z"))
    parsed_df = with_columns_evaluated_once(
        well_formed_df,
        bits=address_to_bits(substring_index("cidr", "/", 1)),
        length=substring_index("cidr", "/", -1).try_cast("int"),
    )
    valid_df = parsed_df.where(col("length") <= length("bits")).withColumn(
        "prefix", _network_prefix()
    )
    return first_per_key(valid_df.drop("cidr", "bits"), ["prefix"], ["network_id"])


def enrich_with_network(events_df: DataFrame, networks_df: DataFrame) -> DataFrame:
    """Add ``network_id``, ``net_name`` and ``category`` from the longest prefix match on ``rhost``.

    Each distinct address is truncated to every prefix length in use, which turns
    a range join over nested CIDR blocks into an equi-join.
    """
    staged_networks = stage(get_valid_networks(networks_df))
    prefix_lengths = staged_networks.rows.select(collect_set("length")).scalar()
    addresses_df = with_columns_evaluated_once(
        events_df.select("rhost").distinct(), bits=address_to_bits(col("rhost"))
    )
    prefixes_df = (
        addresses_df.withColumn("lengths", prefix_lengths)
        .withColumn("length", explode("lengths"))
        .where(col("length") <= length("bits"))
        .select("rhost", _network_prefix().alias("prefix"))
    )
    matches_df = lookup_join(prefixes_df, staged_networks, ["prefix"]).drop("prefix")
    longest_match_df = last_per_key(matches_df, ["rhost"], ["length"]).drop("length")
    return lookup_join(events_df, longest_match_df, ["rhost"], "left")


def _network_prefix() -> Column:
    """Build the join key from the address width (IPv4 or IPv6) and the first ``length`` bits of ``bits``."""
    return concat_ws("/", length("bits"), left("bits", "length"))


def get_latest_verdicts(verdicts_df: DataFrame) -> DataFrame:
    """Return the latest verdict with a non-null ``hostile`` flag for each address."""
    return last_per_key(
        verdicts_df.where(isnotnull("hostile")), ["rhost"], ["judged_at", "verdict_id"]
    )


def find_indicator_matches(raw_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Find lines whose message contains a hostile address as a whole token.

    Tokens are prefiltered by the indicators' character set and minimum length, which excludes nearly all words.
    Lines are deduplicated after the lookup join so that only matches are shuffled.
    """
    hostile_df = get_latest_verdicts(verdicts_df).where("hostile").select("rhost")
    staged_indicators = stage(
        hostile_df.where(col("rhost").rlike(rf"\A{_TOKEN_CHAR_PATTERN}+\z"))
    )
    characters_df = staged_indicators.rows.select(
        "rhost", explode(split("rhost", "")).alias("character")
    )
    charset, min_length = characters_df.select(
        collect_set("character"), F.min(length("rhost"))
    ).first()
    candidate_pattern = (
        f"[{''.join(charset)}]{{{min_length},}}+" if charset else _NEVER_MATCH_PATTERN
    )

    token_pattern = lit(
        f"(?<!{_TOKEN_CHAR_PATTERN}){candidate_pattern}(?!{_TOKEN_CHAR_PATTERN})"
    )
    candidate_tokens = posexplode(
        regexp_extract_all("message", token_pattern, 0)
    ).alias("position", "rhost")
    return (
        lookup_join(
            raw_df.select("line_id", "ts", "sender_ip", candidate_tokens),
            staged_indicators,
            ["rhost"],
            "semi",
        )
        .groupBy("line_id", "rhost", "ts", "sender_ip")
        .agg(count_distinct("position").alias("occurrences"))
    )


def find_cross_platform_attackers(
    events_df: DataFrame, windows_events_df: DataFrame
) -> DataFrame:
    """Find addresses with failed logins on both Linux and Windows hosts."""

    def normalize_failures(df: DataFrame, address_col: str, platform: str) -> DataFrame:
        columns = (
            normalize_source_address(address_col).alias("address"),
            lit(platform).alias("platform"),
        )
        return df.select(*columns, "host", "ts").where(isnotnull("address"))

    def when_platform(platform: str, column: str) -> Column:
        return when(col("platform") == platform, col(column))

    platforms = ("linux", "windows")
    per_host_df = (
        union_all(
            normalize_failures(events_df.where(is_failure()), "rhost", "linux"),
            normalize_failures(
                windows_events_df.where(is_failed_logon()), "ip_address", "windows"
            ),
        )
        .groupBy("address", "platform", "host")
        .agg(
            count("*").alias("failures"),
            F.min("ts").alias("first"),
            F.max("ts").alias("last"),
        )
    )
    return (
        per_host_df.groupBy("address")
        .agg(
            *(
                F.sum(when_platform(name, "failures")).alias(f"{name}_failures")
                for name in platforms
            ),
            *(
                count(when_platform(name, "host")).alias(f"{name}_hosts")
                for name in platforms
            ),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .dropna(subset=["linux_failures", "windows_failures"])
    )

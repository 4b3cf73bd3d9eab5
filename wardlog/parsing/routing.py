"""Routing of syslog lines by facility and severity, mirroring a host's syslog daemon."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    regexp_extract,
    shiftright,
    when,
)

from wardlog.operators.frames import with_columns_evaluated_once
from wardlog.parsing.envelope import deduplicate_lines

# Default selectors of a Linux syslog daemon, as one SQL predicate per destination. RFC 3164 defines
# facilities kern 0, mail 2, daemon 3, auth 4, news 7, authpriv 10, and severities 0 (most severe) to 7.
SELECTORS = {
    "auth.log": "facility IN (4, 10)",
    "syslog": "facility NOT IN (4, 10)",
    "kern.log": "facility = 0",
    "mail.log": "facility = 2",
    "mail.err": "facility = 2 AND severity <= 3",
    "news.crit": "facility = 7 AND severity <= 2",
    "news.err": "facility = 7 AND severity <= 3",
    "news.notice": "facility = 7 AND severity <= 5",
    "emergency": "severity = 0",
    "xconsole": "facility IN (2, 3) OR (facility = 7 AND severity <= 3) OR severity >= 4",
    "forward": "true",
}

_MAX_PRIORITY = 191


def route_by_priority(
    raw_df: DataFrame, selectors: Mapping[str, str] = SELECTORS
) -> DataFrame:
    """Return one row per distinct line and matching ``destination``, with its ``facility`` and ``severity``.

    Both are null if the message does not start with a valid priority.
    """
    raw_priority = regexp_extract("message", r"\A<(\d{1,3})>", 1).try_cast("int")
    priority = when(col("number") <= _MAX_PRIORITY, col("number"))
    destinations = array(
        *(when(expr(predicate), name) for name, predicate in selectors.items())
    )
    return (
        with_columns_evaluated_once(deduplicate_lines(raw_df), number=raw_priority)
        .withColumns({"facility": shiftright(priority, 3), "severity": priority % 8})
        .withColumn("destination", explode(destinations))
        .where(isnotnull("destination"))
        .drop("number")
    )

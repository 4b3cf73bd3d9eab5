"""Log patterns: regular expressions whose capture groups are the fields of a log line.

Matching is unanchored, leftmost, greedy and case-sensitive, and runs in time linear in the
input length. An empty capture is null, and a failed match captures nothing.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnotnull, lit, regexp_replace, split

from wardlog.functions.addresses import DOTTED_QUAD
from wardlog.operators.frames import with_columns_evaluated_once

# Regex tokens for building patterns. Lookarounds replace \b, which in Java also treats
# non-ASCII letters as word characters. No token matches a newline.
INT = r"(?:[+-]|(?<!\d))\d++"
WORD = r"(?<!\w)\w++"
NAME = r"[a-zA-Z0-9._-]+"
ANY = r"[^\n]*"
TIMESTAMP = r"[A-Z][a-z]{2} +\d{1,2} \d{2}:\d{2}:\d{2}"
IP = rf"{DOTTED_QUAD}(?!\w)|[0-9A-Fa-f]*:[0-9A-Fa-f:]*:[0-9A-Fa-f.]*"

_FREE_TEXT = f"({ANY})"
_GROUP_OPENING = re.compile(r"(?<!\\)\((?!\?)")


@dataclass(frozen=True)
class LogPattern:
    """A regex with one capture group per field. At most two groups, excluding a trailing one, may be :data:`ANY`.

    :meth:`attempt` evaluates the regex once and returns all captures. Store the result in a
    column called ``name``; the other methods read that column.
    """

    name: str
    pattern: str
    fields: tuple[str, ...]

    def attempt(self, text_col: str) -> Column:
        """Return an array of the match prefix and the captures, all empty strings if there is no match.

        ``regexp_extract`` would re-evaluate the regex for every field. Instead, the whole text is
        replaced with its newline-delimited captures and then split.
        """
        full_text_regex = rf"\A(?:(?s:.*?){_limit_backtracking(self.pattern)})?(?s:.*)"
        replacement = "\n".join(f"${group}" for group in range(1, len(self.fields) + 2))
        return split(
            regexp_replace(coalesce(text_col, lit("")), full_text_regex, replacement),
            "\n",
        )

    def attempted(self) -> Column:
        """Return whether the pattern was applied to the line."""
        return isnotnull(self.name)

    def failed(self) -> Column:
        """Return whether the match failed, or null if the pattern was not applied."""
        return expr(f"{self.name}[0] = ''")

    def field(self, name: str) -> Column:
        """Return the captured field ``name``, or null if it is empty."""
        capture = f"{self.name}[{self.fields.index(name) + 1}]"
        return expr(f"if({capture} = '', NULL, {capture})")

    def captures(self) -> dict[str, Column]:
        """Return all captured fields, keyed by name."""
        return {name: self.field(name) for name in self.fields}

    def extract(self, df: DataFrame, text_col: str) -> DataFrame:
        """Filter to rows whose ``text_col`` matches and add the captured fields."""
        captures_df = with_columns_evaluated_once(
            df, **{self.name: self.attempt(text_col)}
        )
        return (
            captures_df.where(~self.failed())
            .withColumns(self.captures())
            .drop(self.name)
        )


def _limit_backtracking(pattern: str) -> str:
    """Rewrite ``pattern`` to capture its prefix and skip backtracking that cannot lead to a match.

    A mid-pattern wildcard would be retried from every prefix match, and a second one from every separator,
    which takes cubic time on a crafted line (ReDoS). But if a line's first prefix match fails, so do all later
    ones. And the last separator that the suffix follows is the last one whose next delimiter is the suffix.
    """
    prefix, *parts = pattern.split(_FREE_TEXT)
    delimiters = [_GROUP_OPENING.sub("(?:", part) for part in parts if part]
    if len(delimiters) > 2:
        raise ValueError(
            f"{pattern} has too much free text to be matched in linear time"
        )
    if len(delimiters) == 2:
        separator, suffix = delimiters
        parts[0] += rf"(?=(?>[^\n]*?(?={separator}|{suffix})){suffix})"
    prefix_guard = (
        rf"(?<![^\n])(?>[^\n]*?(?={_GROUP_OPENING.sub('(?:', prefix)}))"
        if delimiters
        else ""
    )
    return _FREE_TEXT.join([f"{prefix_guard}({prefix})", *parts])

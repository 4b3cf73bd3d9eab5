"""Normalisation of syslog lines: envelope, sshd and sudo fields, noise and parse failures.

All parsing runs as projections in the JVM. Malformed input never fails a job.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, lit, when

from wardlog.operators.frames import with_columns_evaluated_once
from wardlog.parsing import sshd
from wardlog.parsing.envelope import (
    ENVELOPE,
    LENIENT_ENVELOPE,
    deduplicate_lines,
    parse_envelope,
)
from wardlog.parsing.shapes import ANY, NAME, LogPattern

# The sudo message format, excluding the padding before the invoking user's name.
_SUDO_COMMAND_REGEX = (
    rf"({NAME}) : TTY=({ANY}) ; PWD=({ANY}) ; USER=({NAME}) ; COMMAND=({ANY})"
)
_SUDO_FIELDS = ("user_name", "tty", "pwd", "sudo_user", "command")

_PAM_SUMMARY_MARKER = "more authentication failures"


@dataclass(frozen=True)
class Dialect:
    """The patterns and noise markers that differ between strict and lenient parsing."""

    envelope: LogPattern
    sudo: LogPattern
    check_pass_markers: tuple[str, ...]
    sudo_session_marker: str

    def shapes(self) -> tuple[LogPattern, ...]:
        """Return every pattern that can be applied to a line, in order."""
        return (
            self.envelope,
            sshd.HEADER,
            *(c.shape for c in sshd.LINE_CLASSES),
            self.sudo,
        )

    def is_sudo_session(self) -> Column:
        """Return whether a line is a sudo session open or close message."""
        return is_sudo() & col("rest").contains(self.sudo_session_marker)

    def noise_reason(self) -> Column:
        """Return the reason a line is classified as noise, or null if it should be stored."""
        msg = col("msg")
        reason = when(msg.contains(_PAM_SUMMARY_MARKER), "pam_summary")
        for marker in self.check_pass_markers:
            reason = reason.when(msg.contains(marker), "check_pass")
        return reason.when(self.is_sudo_session(), "sudo_session")


STRICT = Dialect(
    ENVELOPE,
    LogPattern("sudo", rf":   {_SUDO_COMMAND_REGEX}", _SUDO_FIELDS),
    check_pass_markers=("check pass:",),
    sudo_session_marker="session",
)

# Handles cases that strict parsing misses: hosts such as 'web-1', invoking users whose name is not
# six characters long (sudo pads it to eight), and commands that only contain the word 'session'.
LENIENT = Dialect(
    LENIENT_ENVELOPE,
    LogPattern("sudo", rf": ++{_SUDO_COMMAND_REGEX}", _SUDO_FIELDS),
    check_pass_markers=("check pass:", "check pass;"),
    sudo_session_marker="pam_unix(sudo:session)",
)


def is_sudo() -> Column:
    """Return whether a line's program is exactly ``sudo``."""
    return col("program") == "sudo"


def match_patterns(lines_df: DataFrame, dialect: Dialect = STRICT) -> DataFrame:
    """Match each pattern against the lines it applies to, adding one column per pattern."""
    envelope_df = parse_envelope(lines_df, dialect.envelope)
    return _match_sudo_pattern(
        sshd.match_line_classes(sshd.parse_header(envelope_df)), dialect
    )


def normalize(lines_df: DataFrame, dialect: Dialect = STRICT) -> DataFrame:
    """Add all syslog fields to rows with a ``message`` and ``sender_ip``. No row is dropped.

    ``parse_failed`` is true if any applied pattern did not match. Noise lines have a
    ``noise_reason`` and the ``type`` ``throwaway``; other lines have the type ``syslog``.
    """
    fields = sshd.coalesce_class_fields()
    for name, value in dialect.sudo.captures().items():
        fields[name] = coalesce(fields[name], value) if name in fields else value
    fields["parse_failed"] = greatest(
        *(pattern.failed() for pattern in dialect.shapes())
    )
    fields["noise_reason"] = dialect.noise_reason()
    return (
        match_patterns(lines_df, dialect)
        .withColumns(fields)
        .withColumn(
            "type", when(isnull("noise_reason"), "syslog").otherwise("throwaway")
        )
        .drop("rest", "msg", *(pattern.name for pattern in dialect.shapes()))
    )


def drop_noise(events_df: DataFrame) -> DataFrame:
    """Filter out normalised lines that are classified as noise."""
    return events_df.where(isnull("noise_reason"))


def extract_noise_lines(raw_df: DataFrame, dialect: Dialect = STRICT) -> DataFrame:
    """Return deduplicated noise lines with their ``reason``. Only the header fields are parsed."""
    markers = (
        _PAM_SUMMARY_MARKER,
        *dialect.check_pass_markers,
        dialect.sudo_session_marker,
    )
    lines_df = sshd.parse_header(
        parse_envelope(deduplicate_lines(raw_df, *markers), dialect.envelope)
    )
    labeled_df = lines_df.withColumns(
        {"reason": dialect.noise_reason(), "type": lit("throwaway")}
    )
    return labeled_df.where(isnotnull("reason")).select(
        *raw_df.columns, "host", "program", "type", "reason"
    )


def extract_sudo_lines(raw_df: DataFrame, dialect: Dialect = STRICT) -> DataFrame:
    """Return deduplicated sudo lines, excluding noise, with their fields where they can be parsed."""
    lines_df = parse_envelope(deduplicate_lines(raw_df, " sudo"), dialect.envelope)
    sudo_df = lines_df.where(
        is_sudo() & ~coalesce(dialect.is_sudo_session(), lit(False))
    )
    fields = dialect.sudo.captures() | {"parse_failed": dialect.sudo.failed()}
    return _match_sudo_pattern(sudo_df, dialect).withColumns(fields)


def _match_sudo_pattern(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    sudo_match = when(is_sudo(), dialect.sudo.attempt("rest"))
    return with_columns_evaluated_once(lines_df, **{dialect.sudo.name: sudo_match})

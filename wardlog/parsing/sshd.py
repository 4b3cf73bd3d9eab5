"""Parsing of sshd authentication events: line classes, patterns and fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    struct,
    when,
)

from wardlog.operators.frames import with_columns_evaluated_once
from wardlog.parsing.envelope import deduplicate_lines, parse_envelope
from wardlog.parsing.shapes import ANY, INT, IP, NAME, WORD, LogPattern

FAILURE = "failure"
SUCCESS = "successful"

FIELDS = (
    "authentication",
    "logname",
    "uid",
    "euid",
    "tty",
    "ruser",
    "rhost",
    "user_name",
    "port",
    "log_section",
    "conn_state",
)

HEADER = LogPattern("sshd_header", rf"({INT})?\]: ({ANY})", ("pid", "msg"))


@dataclass(frozen=True)
class LineClass:
    """A class of sshd line, identified by substrings of ``msg``. A crafted line can match several classes.

    Attributes:
        shape: The pattern that captures the class's fields. Its name is also the name of the class.
        markers: Substrings that must all occur.
        unless: A substring that must not occur.
        constants: Fields that are set whether or not the pattern matches.
    """

    shape: LogPattern
    markers: tuple[str, ...]
    unless: str | None = None
    constants: Mapping[str, str] = field(default_factory=dict)

    def applies(self) -> Column:
        """Return whether ``msg`` belongs to this class, or null if ``msg`` is null."""
        msg = col("msg")
        condition = ~msg.contains(self.unless) if self.unless else lit(True)
        for marker in reversed(self.markers):
            condition = msg.contains(marker) & condition
        return condition

    def values(self) -> dict[str, Column]:
        """Return the fields that this class sets. They are null for lines of other classes."""
        attempted = self.shape.attempted()
        constants = {
            name: when(attempted, value) for name, value in self.constants.items()
        }
        return self.shape.captures() | constants


# The message formats of OpenSSH and of Linux-PAM's pam_unix module.
_PAM_AUTH_MARKER = "pam_unix(sshd:auth):"
_PAM_REGEX = rf"({WORD}); logname=({ANY}) uid=({INT}) euid=({INT}) tty=({WORD}) ruser=({ANY}) rhost=({IP})"
_PAM_FIELDS = ("authentication", "logname", "uid", "euid", "tty", "ruser", "rhost")
_CLIENT_REGEX = rf"({NAME}) from ({IP}) port ({INT})"
_CLIENT_FIELDS = ("user_name", "rhost", "port")

_AUTH_LOG_CONSTANTS = {"log_section": "auth-log"}
_NON_PAM_CONSTANTS = _AUTH_LOG_CONSTANTS | dict.fromkeys(
    ("logname", "uid", "euid", "tty", "ruser"), ""
)

PAM_KNOWN = LineClass(
    LogPattern(
        "pam_known", rf"{_PAM_REGEX}  user=({NAME})", (*_PAM_FIELDS, "user_name")
    ),
    markers=(_PAM_AUTH_MARKER, " user="),
    constants=_AUTH_LOG_CONSTANTS,
)
PAM_UNKNOWN = LineClass(
    LogPattern("pam_unknown", _PAM_REGEX, _PAM_FIELDS),
    markers=(_PAM_AUTH_MARKER,),
    unless=" user=",
    constants=_AUTH_LOG_CONSTANTS | {"user_name": "", "port": ""},
)
FAILED_INVALID = LineClass(
    LogPattern(
        "failed_invalid",
        rf"Failed password for invalid user {_CLIENT_REGEX}",
        _CLIENT_FIELDS,
    ),
    markers=("Failed password", "for invalid user"),
    constants=_NON_PAM_CONSTANTS | {"authentication": FAILURE},
)
FAILED = LineClass(
    LogPattern("failed", rf"Failed password for {_CLIENT_REGEX} ssh2", _CLIENT_FIELDS),
    markers=("Failed password",),
    unless="for invalid user",
    constants=_NON_PAM_CONSTANTS | {"authentication": FAILURE},
)
INVALID_REQUEST = LineClass(
    LogPattern("invalid_request", rf": invalid user ({NAME})", ("user_name",)),
    markers=("input_userauth_request: invalid user",),
    constants=_NON_PAM_CONSTANTS | {"authentication": FAILURE, "rhost": "", "port": ""},
)
ACCEPTED = LineClass(
    LogPattern(
        "accepted", rf"Accepted password for {_CLIENT_REGEX} ssh2", _CLIENT_FIELDS
    ),
    markers=("Accepted password for ",),
    constants=_NON_PAM_CONSTANTS | {"authentication": SUCCESS},
)
CLOSED = LineClass(
    LogPattern(
        "closed",
        rf"Connection ({ANY}) by ({IP}) port ({INT}) ",
        ("conn_state", "rhost", "port"),
    ),
    markers=("Connection closed by",),
)

# In order of precedence, for lines that match several classes.
LINE_CLASSES = (
    PAM_KNOWN,
    PAM_UNKNOWN,
    FAILED_INVALID,
    FAILED,
    INVALID_REQUEST,
    ACCEPTED,
    CLOSED,
)


def is_sshd() -> Column:
    """Return whether a line's program is exactly ``sshd``."""
    return col("program") == "sshd"


def is_failure() -> Column:
    """Return whether an event is a failed authentication."""
    return col("authentication") == FAILURE


def is_success() -> Column:
    """Return whether an event is a successful password authentication."""
    return col("authentication") == SUCCESS


def parse_header(lines_df: DataFrame) -> DataFrame:
    """Split the ``rest`` of sshd lines into ``pid`` and ``msg``; both are null on other lines."""
    header_match = when(is_sshd(), HEADER.attempt("rest"))
    return with_columns_evaluated_once(
        lines_df, **{HEADER.name: header_match}
    ).withColumns(HEADER.captures())


def match_line_classes(
    lines_df: DataFrame, classes: Sequence[LineClass] = LINE_CLASSES
) -> DataFrame:
    """Apply each class's pattern to the lines of that class, adding one column per pattern."""
    match_cols = {
        c.shape.name: when(c.applies(), c.shape.attempt("msg")) for c in classes
    }
    return with_columns_evaluated_once(lines_df, **match_cols)


def coalesce_class_fields() -> dict[str, Column]:
    """Return every sshd field, coalesced across the line classes in order of precedence."""
    values_by_class = [line_class.values() for line_class in LINE_CLASSES]
    return {
        name: coalesce(*(values[name] for values in values_by_class if name in values))
        for name in FIELDS
    }


def classify_lines(raw_df: DataFrame) -> DataFrame:
    """Return each distinct sshd line's ``pid``, ``msg`` and comma-separated line classes."""
    lines_df = parse_header(
        parse_envelope(deduplicate_lines(raw_df, " sshd")).where(is_sshd())
    )
    class_names = (
        when(line_class.applies(), line_class.shape.name) for line_class in LINE_CLASSES
    )
    return lines_df.select(
        "line_id",
        "pid",
        "msg",
        HEADER.failed().alias("header_failed"),
        concat_ws(",", *class_names).alias("line_classes"),
    )


def extract_class_fields(raw_df: DataFrame, classes: Sequence[LineClass]) -> DataFrame:
    """Return one row per distinct line and matching class in ``classes``, with only that class's fields set.

    Adds ``line_class``, ``shape_failed`` and all of :data:`FIELDS`.
    """

    def build_class_struct(line_class: LineClass) -> Column:
        values = dict.fromkeys(FIELDS, lit(None).cast("string")) | line_class.values()
        return struct(
            lit(line_class.shape.name).alias("line_class"),
            line_class.shape.failed().alias("shape_failed"),
            *(value.alias(name) for name, value in values.items()),
        )

    markers = sorted({line_class.markers[0] for line_class in classes})
    lines_df = match_line_classes(
        parse_header(parse_envelope(deduplicate_lines(raw_df, *markers))), classes
    )
    exploded_df = lines_df.select("*", inline(array(*map(build_class_struct, classes))))
    return exploded_df.where(col("shape_failed").isNotNull())

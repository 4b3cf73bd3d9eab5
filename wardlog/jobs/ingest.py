"""Ingest raw feeds, archives and events from other collectors into the stores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from wardlog.cluster.concurrency import run_concurrently
from wardlog.cluster.scratch import stage
from wardlog.operators.ranking import first_per_key
from wardlog.parsing.archive import date_lines, normalize_dated
from wardlog.parsing.syslog import (
    STRICT,
    Dialect,
    drop_noise,
    extract_noise_lines,
    normalize,
)
from wardlog.parsing.windows import is_event_log, parse_documents, with_event_key
from wardlog.rules.alerts import SUDO
from wardlog.rules.sudo import sudo_alerts
from wardlog.storage.store import Store

# Values of the syslog store's origin column.
SOURCE_FEED = "feed"
SOURCE_ARCHIVE = "archive"
SOURCE_IMPORT = "import"


def ingest_syslog(
    raw: DataFrame, store: Store, dialect: Dialect = STRICT, keep_noise: bool = False
) -> None:
    """Normalise raw lines, drop noise and store the result. Copy sudo events to the alert store."""
    lines = raw.withColumn("origin", lit(SOURCE_FEED))
    run_concurrently(
        store.spark,
        lambda: store.syslog.load(
            lines, lambda new_lines: drop_noise(normalize(new_lines, dialect))
        ),
        lambda: audit_sudo(raw, store, dialect),
    )
    if keep_noise:
        store_noise(raw, store, dialect)


def audit_sudo(raw: DataFrame, store: Store, dialect: Dialect = STRICT) -> None:
    """Load all sudo events, excluding noise, into the alert store."""
    with stage(sudo_alerts(raw, dialect)) as alerts:
        store.alerts.load(SUDO, alerts)


def store_noise(raw: DataFrame, store: Store, dialect: Dialect = STRICT) -> None:
    """Store the lines dropped during ingestion in a separate table, along with the reason."""
    with stage(extract_noise_lines(raw, dialect)) as noise:
        store.noise.load(noise)


def import_events(events: DataFrame, store: Store, origin: str = SOURCE_IMPORT) -> None:
    """Import events normalised by another collector. Their line ids never collide with other origins' ids."""
    labelled_events = events.withColumns({"origin": lit(origin), "type": lit("syslog")})
    store.syslog.load(labelled_events)


def backfill_archive(
    archive: DataFrame, store: Store, dialect: Dialect = STRICT
) -> None:
    """Backfill lines from rotated log files by event time, and quarantine those that cannot be dated."""
    origin_column = {"origin": lit(SOURCE_ARCHIVE)}

    def to_events(lines: DataFrame) -> DataFrame:
        return drop_noise(normalize_dated(lines, dialect)).withColumns(origin_column)

    with stage(date_lines(archive)) as dated_lines:
        run_concurrently(
            store.spark,
            lambda: store.syslog.load(
                dated_lines.where(isnotnull("ts")).withColumns(origin_column), to_events
            ),
            lambda: store.undatable_lines.load(dated_lines.where(isnull("ts"))),
        )


def ingest_beats(raw: DataFrame, store: Store) -> None:
    """Store valid event-log documents from Windows agents, and quarantine invalid payloads.

    Payloads are parsed once and staged in scratch space, and both tables are loaded from the staged data.
    """
    is_valid = isnotnull("ts")
    documents = parse_documents(raw).where(~is_valid | is_event_log())
    with stage(
        documents.withColumn("payload", when(~is_valid, col("payload")))
    ) as parsed:
        run_concurrently(
            store.spark,
            lambda: store.beats.load(parsed.where(is_valid)),
            lambda: store.invalid_beats.load(parsed.where(~is_valid)),
        )


def ingest_probes(probes: DataFrame, store: Store) -> None:
    """Store deduplicated probes, including those without a result, partitioned by event date."""
    store.probes.load(probes)


def deduplicate_winlog(winlog: DataFrame, store: Store) -> None:
    """Deduplicate and store structured Windows events, however often or late an agent resends them."""
    keyed_events = with_event_key(winlog.where(is_event_log()))
    store.winlog.load(
        keyed_events,
        lambda new_events: first_per_key(new_events, ["ts", "event_key"], ["entry_id"]),
    )

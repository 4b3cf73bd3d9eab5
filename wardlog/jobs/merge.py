"""Compact the small files left by repeated loads into fewer, time-sorted files."""

from functools import partial

from wardlog.cluster.concurrency import run_concurrently
from wardlog.jobs.retention import get_summarized_dates
from wardlog.storage.store import Store

ROWS_PER_FILE = 5_000_000

_MAX_CONCURRENT_DATES = 8


def compact_event_files(store: Store, rows_per_file: int = ROWS_PER_FILE) -> list[str]:
    """Compact each event table date partition that has new files. Return the folders that can be deleted.

    Must not run concurrently with a load. Summarised syslog partitions are skipped because their
    summaries reference data files by name.
    """
    tables = (
        store.syslog,
        store.noise,
        store.beats,
        store.winlog,
        store.probes,
        store.applied_probes,
    )
    summarized_dates = get_summarized_dates(store)
    compaction_tasks = [
        partial(table.merge, day, rows_per_file)
        for table in tables
        for day in table.periods()
        if table is not store.syslog or day not in summarized_dates
    ]
    run_concurrently(store.spark, *compaction_tasks, at_once=_MAX_CONCURRENT_DATES)
    return [folder for table in tables for folder in table.superseded()]

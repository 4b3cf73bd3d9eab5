"""Batch and streaming readers for input feeds landed as Parquet or JSON Lines files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlog import schemas

FORMATS = ("parquet", "json")

_BATCH_BYTES_PER_CORE = 64 << 20


def get_default_batch_bytes(spark: SparkSession) -> int:
    """Return the default micro-batch size in bytes, which bounds the state a batch adds per core."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


@dataclass(frozen=True)
class Feed:
    """An input source, defined by its table name and schema."""

    name: str
    schema: str

    def read(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read all files under ``path`` recursively."""
        return spark.read.load(path, file_format, self.schema, **_FILE_OPTIONS)

    def stream(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        batch_bytes: int | None = None,
    ) -> DataFrame:
        """Stream files under ``path`` as they arrive, oldest first, about ``batch_bytes`` per micro-batch."""
        rate_limit_options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
        return spark.readStream.load(
            path, file_format, self.schema, **_FILE_OPTIONS, **rate_limit_options
        )

    def table(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read this feed's recorded table from ``<data_dir>/<name>.parquet``."""
        return self.read(spark, f"{data_dir}/{self.name}.parquet")


# A malformed JSON line indicates a collector fault, not bad sender data. It has no ID or
# timestamp to store it under, so fail the job instead of emitting a row of nulls.
_FILE_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST", "timeZone": "UTC"}

RAW_SYSLOG = Feed("raw_syslog", schemas.RAW_SYSLOG)
RAW_BEATS = Feed("raw_beats", schemas.RAW_BEATS)
PROBES = Feed("probes", schemas.PROBES)
ARCHIVED_LINES = Feed("archived_lines", schemas.ARCHIVED_LINES)
SYSLOG_EVENTS = Feed("syslog_store", schemas.SYSLOG_EVENTS)
WINLOG = Feed("winlog", schemas.WINLOG)
ALERT_LOG = Feed("alert_log", schemas.ALERT_LOG)
INCIDENT_UPDATES = Feed("incident_updates", schemas.INCIDENT_UPDATES)
SEARCH_RESPONSES = Feed("search_responses", schemas.SEARCH_RESPONSES)
ADDRESS_VERDICTS = Feed("address_verdicts", schemas.ADDRESS_VERDICTS)
NETWORKS = Feed("networks", schemas.NETWORKS)

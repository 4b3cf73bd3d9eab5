"""Score newly landed log lines with a previously trained model."""

from pyspark.sql import DataFrame

from wardlog.models.hostile_addresses import score_with_saved_model
from wardlog.parsing.envelope import deduplicate_lines
from wardlog.parsing.syslog import STRICT, Dialect, drop_noise, normalize
from wardlog.storage.table import save_table


def score_new_addresses(
    raw: DataFrame, model_dir: str, output_dir: str, dialect: Dialect = STRICT
) -> DataFrame:
    """Write a hostility score for each remote address in ``raw`` to the new folder ``output_dir``."""
    events = drop_noise(normalize(deduplicate_lines(raw, " sshd"), dialect))
    return save_table(score_with_saved_model(events, model_dir), output_dir)

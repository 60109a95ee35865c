"""SparkSession setup with defaults for these jobs. The library also works with any other session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "tillstream", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master, resource sizing and time zone are left to `spark-submit`."""
    return (
        SparkSession.builder.appName(name)
        .config(map=DEFAULTS | (settings or {}))
        .getOrCreate()
    )


@contextmanager
def temporary_setting(
    spark: SparkSession, name: str, value: str | int
) -> Iterator[None]:
    """Override a session config value within a `with` block and restore its original state on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)

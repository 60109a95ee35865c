"""Fetch, log and read exchange rate pages."""

import time
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from urllib.error import HTTPError
from urllib.request import urlopen

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_micros, to_micros
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.logs import TimePartitionedLog, get_partitions_in_range

_PAGE_SCHEMA = "fetch_id bigint, fetched_at timestamp_ntz, http_status int, html string"
_DAY = timedelta(days=1)

# Given a range of epoch microseconds, returns at least every page that was the latest at some point in it.
PageSource = Callable[[range], DataFrame]


def read_pages(folder: Folder, span: range | None = None) -> DataFrame:
    """Read pages from the log written by `fetch_page` (possibly empty), or from a plain Parquet file or directory.

    If `span` is given, prune the log to the daily partitions with a page that was the latest at some point in it.
    """
    log = TimePartitionedLog(folder, _PAGE_SCHEMA, _DAY)
    if folder.exists() and not log.loose.folder.exists():
        return Parquet(_PAGE_SCHEMA).load(folder.spark.read, folder.path)
    if span is None:
        return log.read().drop("at")
    prior_day, partitions = span.start // to_micros(_DAY) - 1, get_partitions_in_range(
        span, _DAY, log.filed
    )
    if (
        not log.filed.read([(prior_day,)]).inputFiles()
        and log.during(range(prior_day * to_micros(_DAY), span.start + 1)).isEmpty()
    ):
        prior_day = max(
            (int(day) for (day,) in log.filed.partitions() if int(day) < prior_day),
            default=prior_day,
        )
    return log.read([(prior_day,), *partitions]).drop("at")


def fetch_page(url: str, folder: Folder, timeout_seconds: float = 10) -> None:
    """Fetch a page and log the result. Failures are logged too, because they end the previous rate's validity."""
    now = datetime.now(UTC)
    try:
        with urlopen(url, timeout=timeout_seconds) as response:
            status = response.status or 200
            html = response.read().decode(
                response.headers.get_content_charset("utf-8"), errors="replace"
            )
    except HTTPError as error:
        status, html = error.code, None
    except OSError:
        status, html = None, None
    values = {
        "fetch_id": time.time_ns(),
        "fetched_at": now,
        "http_status": status,
        "html": html,
    }
    df = folder.spark.range(1, numPartitions=1).withColumns(
        {name: F.lit(value) for name, value in values.items()}
    )
    append_page_log(
        folder,
        str(values["fetch_id"]),
        df.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz")),
    )


def append_page_log(folder: Folder, label: str, pages_df: DataFrame) -> None:
    TimePartitionedLog(folder, _PAGE_SCHEMA, _DAY).append(
        label, pages_df.withColumn("at", epoch_micros("fetched_at"))
    )

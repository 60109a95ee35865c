"""Set up console job runs, each using the exchange rate as of its start time."""

from datetime import datetime
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame

from tillstream.sources.folder import Folder
from tillstream.sources.topics import Topic
from tillstream.streaming.storage import ConsoleJob


class ConsoleRun(NamedTuple):
    job: ConsoleJob
    source: DataFrame


def get_checkpoint_folder(state: Folder, start: datetime, group: str | None) -> Folder:
    """Return a run's checkpoint folder. Runs in the same consumer group share one; other runs each get their own."""
    return state / (
        f"group-{quote(group, safe='')}" if group else f"run-{start:%Y%m%d-%H%M%S-%f}"
    )


def open_console(
    topic: Topic,
    pages: DataFrame,
    state: Folder,
    start: datetime,
    starting: str = "latest",
    group: str | None = None,
) -> ConsoleRun | None:
    """Return the job and its source stream, or None without advancing offsets if no rate is available at `start`.

    The stream resumes from the group's checkpoint if there is one, or else starts at the 'earliest' or 'latest' offset.
    """
    job = ConsoleJob.at_start(get_checkpoint_folder(state, start, group), pages, start)
    return job and ConsoleRun(job, topic.subscribe(job.folder, starting))

"""End-to-end pipeline from incoming CSV files to the report."""

from pyspark.sql import DataFrame

from tillstream.jobs.store import Report, publish_snapshot
from tillstream.sources.folder import Folder
from tillstream.sources.pages import PageSource
from tillstream.sources.tables import PaymentStore
from tillstream.sources.topics import FolderTopic, Topic
from tillstream.streaming.ingest import PublishJob
from tillstream.streaming.storage import StorageJob


def run_chain(
    files_df: DataFrame,
    read_pages: PageSource,
    folder: Folder,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish a stream of CSV files, store their payments, snapshot the store and return the snapshot's report.

    Each stage reads the previous stage's output under `folder`, so the topic is consumed from its earliest offset.
    Later runs are incremental: they process only new files, and skip the snapshot if there are none.
    """
    topic = topic or FolderTopic(folder / "topic")
    store = PaymentStore(folder / "store")
    PublishJob(folder / "publisher", topic).drain(files_df)
    StorageJob(folder / "storage", store, read_pages).drain(topic.stream())
    return Report(folder / "report").follow(publish_snapshot(store, folder / "shared"))

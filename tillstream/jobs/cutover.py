"""Load one store with historical payments from the export and live payments from the topic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import txn_date
from tillstream.jobs.store import backfill, publish_snapshot
from tillstream.sources.folder import Folder
from tillstream.sources.pages import PageSource
from tillstream.sources.tables import PaymentStore
from tillstream.streaming.storage import StorageJob
from tillstream.streaming.totals import StatisticsRefreshJob


class CutoverJob(StorageJob):
    """Stream payments dated on or after `cutover` and backfill the rest, so that the two sources never overlap."""

    def __init__(
        self, folder: Folder, store: PaymentStore, read_pages: PageSource, cutover: date
    ):
        super().__init__(folder, store, read_pages)
        self.cutover = cutover

    def payments(self, batch_df: DataFrame) -> DataFrame:
        return super().payments(batch_df).filter(self._is_live())

    def backfill(self, export_df: DataFrame, rate: Decimal) -> None:
        """Overwrite the backfill, leaving streamed payments unchanged."""
        backfill(export_df.filter(~self._is_live()), self.store.folder, rate)

    def publish(self, snapshot_folder: Folder, stats_folder: Folder) -> DataFrame:
        """Refresh the shared snapshot and stored statistics from the full store, and return the statistics."""
        publish_snapshot(self.store, snapshot_folder)
        return StatisticsRefreshJob(stats_folder).refresh(self.store).result()

    def _is_live(self) -> Column:
        return F.coalesce(txn_date() >= self.cutover, F.lit(False))

"""Jobs that train and persist a risk model."""

import logging
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.models.features import FEATURE_SCHEMA, point_in_time_features
from tillstream.models.risk import RiskModel, quality
from tillstream.operators.payments import filter_parseable
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)


def split_by_date(
    txns: DataFrame, label: Column, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split labelled records with a valid date into train (before `cutoff`) and test (on or after it) sets."""
    labelled_df = filter_parseable(
        txns.withColumn("label", label).filter(F.isnotnull("label")), "txn_date"
    )
    return labelled_df.filter(F.col("txn_date") < cutoff), labelled_df.filter(
        F.col("txn_date") >= cutoff
    )


def write_features(txns: DataFrame, target: Folder) -> SnapshotTable:
    """Overwrite the feature table with point-in-time features for these transactions."""
    table = SnapshotTable(target, Parquet(FEATURE_SCHEMA))
    table.replace(point_in_time_features(txns))
    return table


class ModelFolder:
    """Storage for one model and its backtest `scores` and `quality` metrics. Each new model needs a new folder."""

    def __init__(self, folder: Folder):
        self.saved = folder / "model"
        self._staging = folder / "_staging"
        self.scores = SnapshotTable(
            folder / "scores", Parquet("record_id bigint, label int, score double")
        )
        self.quality = SnapshotTable(
            folder / "quality",
            Parquet(
                "txn_count bigint, mean_label double, mean_score double, brier_score double, roc_area double"
            ),
        )

    def load(self) -> RiskModel:
        return RiskModel.load(self.saved)

    def train_once(self, train_df: DataFrame) -> RiskModel:
        """Load the saved model if it exists; otherwise fit one on `train_df` and save it."""
        if self.saved.exists():
            return self.load()
        model = RiskModel.fit(train_df)
        staging_folder = self._staging / uuid.uuid4().hex
        model.save(staging_folder)
        staging_folder.rename_to(self.saved)
        return model

    def backtest(self, txns: DataFrame, label: Column, cutoff: date) -> DataFrame:
        """Train on records before `cutoff`, score the rest, write the quality metrics and return the scores."""
        train_df, test_df = split_by_date(txns, label, cutoff)
        self.scores.replace(self.train_once(train_df).score(test_df))
        self.quality.replace(quality(self.scores.read()))
        logger.info(
            "Quality from %s on: %s", cutoff, self.quality.read().first().asDict()
        )
        return self.scores.read()

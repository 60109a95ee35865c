"""Fraud risk scoring for streaming transactions."""

from pyspark.sql import DataFrame

from tillstream.models.risk import RiskModel, fraud_label
from tillstream.operators.messages import parse
from tillstream.schema import MESSAGE_KEY_SCHEMA
from tillstream.sources.folder import Folder
from tillstream.sources.formats import Parquet
from tillstream.sources.tables import AppendTable
from tillstream.streaming.job import StreamJob


class ScoringJob(StreamJob):
    """Score every parseable message for fraud, storing its fraud label with the score for model monitoring."""

    def __init__(self, folder: Folder, model: RiskModel):
        super().__init__(folder)
        self.model = model
        self.scores = AppendTable(
            folder / "scores", Parquet(f"{MESSAGE_KEY_SCHEMA}, label int, score double")
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        scored = self.model.score(parse(batch).filter("readable"))
        self.scores.append(label, scored.withColumn("label", fraud_label()))

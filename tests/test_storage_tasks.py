"""Test that a single-partition backlog is parsed by multiple tasks."""

from tests.support import NOON, after, pages, make_payload, collect_sorted_rows, topic
from tillstream.sources.tables import PaymentStore
from tillstream.streaming.ledger import ReplayedStorageJob


def test_large_batch_is_repartitioned_before_parsing(spark, folder):
    backlog_df = topic(spark, [(after(seconds=1), make_payload())] * 10_000).coalesce(1)
    job = ReplayedStorageJob(
        folder / "job",
        PaymentStore(folder / "store"),
        lambda _: pages(spark, [(NOON, "25,000")]),
    )
    job.write_batch(backlog_df, "0")
    assert len(job.priced.read().inputFiles()) == min(
        2, spark.sparkContext.defaultParallelism
    )
    assert collect_sorted_rows(job.ledger.read(), "message_count", "stored_count") == [
        (10_000, 10_000)
    ]

"""Tests that reconciliation scales to larger exports by adding tasks while keeping task size bounded."""

from pyspark.sql import functions as F

from tests.support import export, collect_sorted_rows
from tillstream.operators.quality import find_count_mismatches
from tillstream.operators.skew import TASK_ROWS_CONF
from tillstream.session import temporary_setting


def test_reconciliation_partition_size_is_bounded(spark, at_scale):
    export_df = export(spark, [{"zip": str(n)} for n in range(600)] + [{}] * 100)
    with temporary_setting(spark, TASK_ROWS_CONF, 25):
        mismatches_df = find_count_mismatches(
            export_df, export(spark, [{"zip": "0"}, {}])
        )
    assert (
        max(
            size
            for _, size in mismatches_df.groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        <= 50
    )
    expected = [(str(n), 1, 0) for n in range(1, 600)] + [("10007", 100, 1)]
    assert collect_sorted_rows(
        mismatches_df, "zip", "export_count", "topic_count"
    ) == sorted(expected)

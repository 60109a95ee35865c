"""As-of joins between a large table and a timeline.

Timeline entries are converted to spans that cover all time, replicated to each time bucket they overlap. Normally
the bucketed spans are broadcast and equi-joined on the bucket, so the large table is never shuffled. If the timeline
is too large to broadcast, or a bucket is too dense, rows and spans are unioned, sorted and forward-filled instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_micros
from tillstream.operators.ordered import Ordered, ordered
from tillstream.operators.skew import (
    get_broadcast_threshold,
    get_hot_key_threshold,
    find_hot_keys,
    row_bytes,
)
from tillstream.sources.scratch import materialize

_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62
# The join compares a row with every span in its bucket, so sorting is cheaper at this many spans or more.
_DENSE_BUCKET_THRESHOLD = 200


def join_latest(
    df: DataFrame, time_col: str, timeline: DataFrame, entry_time_col: str
) -> DataFrame:
    """Join each row to the latest timeline entry whose `entry_time_col` is at or before the row's `time_col`.

    `entry_time_col` must be unique. Rows with a null time or no matching entry get nulls.
    """
    return _join_spans(
        df, epoch_micros(time_col), timeline, epoch_micros(entry_time_col)
    )


def join_next(
    df: DataFrame, time_col: str, timeline: DataFrame, entry_time_col: str
) -> DataFrame:
    """Join each row to the first timeline entry whose `entry_time_col` is strictly after the row's `time_col`.

    `entry_time_col` must be unique. Unmatched rows get nulls.
    """
    return _join_spans(
        df, -epoch_micros(time_col) - 1, timeline, -epoch_micros(entry_time_col)
    )


def _join_spans(
    df: DataFrame, row_time: Column, timeline: DataFrame, start: Column
) -> DataFrame:
    entries = materialize(
        timeline.select(
            start.alias("_start"), F.struct(*timeline.columns).alias("_entry")
        )
    )
    agg_exprs = (
        F.count("*"),
        F.max(row_bytes(entries)),
        F.percentile_approx("_start", [0.25, 0.75], 100),
    )
    entry_count, max_row_bytes, quartiles = entries.agg(*agg_exprs).first()
    bucketize = _make_bucketizer(entry_count, *(quartiles or (0, 0)))
    spans = _build_spans(entries, entry_count).withColumn(
        "_bucket", F.explode(F.sequence(bucketize("_start"), bucketize("_stop")))
    )
    bucketed_df = df.withColumn(
        "_at", F.coalesce(row_time, F.lit(_BEFORE_ALL))
    ).withColumn("_bucket", bucketize("_at"))

    can_broadcast = 2 * entry_count * (max_row_bytes or 0) <= get_broadcast_threshold(
        df
    )
    if (
        can_broadcast
        and find_hot_keys(
            entries.select(bucketize("_start").alias("_bucket")),
            _DENSE_BUCKET_THRESHOLD,
        )
        is None
    ):
        in_span = (F.col("_start") <= F.col("_at")) & (F.col("_at") < F.col("_stop"))
        joined = bucketed_df.join(F.broadcast(spans), "_bucket").filter(in_span)
    else:
        joined = _forward_fill_spans(bucketed_df, spans)
    return joined.select(*df.columns, "_entry.*")


def _build_spans(entries: DataFrame, entry_count: int) -> DataFrame:
    """Add an exclusive `_stop` to each entry, plus a sentinel span for the time before the first entry."""
    sentinel = entries.sparkSession.range(1, numPartitions=1).select(
        F.lit(_BEFORE_ALL).alias("_start")
    )
    starts = entries.unionByName(sentinel, allowMissingColumns=True)
    # The entry count is already known, so a short timeline can skip skew sampling and use a single window.
    make_ordered = Ordered if entry_count < get_hot_key_threshold(entries) else ordered
    return (
        make_ordered(starts, [], ["_start"])
        .reversed()
        .previous("_stop", F.col("_start"))
        .rows()
        .fillna({"_stop": _AFTER_ALL})
    )


def _make_bucketizer(
    entry_count: int, lower_quartile: int, upper_quartile: int
) -> Callable[[str], Column]:
    """Return a function that maps a time column to `entry_count` equal-width buckets.

    Each row is then compared with only a few spans, and bucketing at most doubles the number of spans, however
    dense or long the timeline is. The range is derived from the quartiles so that outliers do not widen the buckets.
    """
    margin = upper_quartile - lower_quartile + 1e6

    def bucketize(time_col: str) -> Column:
        bucket_id = F.width_bucket(
            time_col,
            F.lit(lower_quartile - margin),
            F.lit(upper_quartile + margin),
            max(entry_count, 1),
        )
        # Never null, but marking it non-nullable avoids a per-row null check that would recompute the time column.
        return F.coalesce(bucket_id, F.lit(0))

    return bucketize


def _forward_fill_spans(bucketed_df: DataFrame, spans: DataFrame) -> DataFrame:
    """Forward-fill each span's entry to the rows that follow it in its bucket.

    `_source` is a row's input partition ID. It sorts the row after a span with the same timestamp, whose `_source`
    is null, and allows the rows of one hot timestamp to be split into slices.
    """
    span_starts = spans.select(
        "_bucket", F.col("_start").alias("_at"), F.struct("_entry").alias("_span")
    )
    with_partition_id = materialize(
        bucketed_df.withColumn("_source", F.spark_partition_id())
    )
    combined = with_partition_id.unionByName(span_starts, allowMissingColumns=True)
    filled = (
        ordered(combined, ["_bucket"], ["_at", "_source"])
        .latest("_in_force", F.col("_span"))
        .rows()
    )
    return filled.filter(F.isnotnull("_source")).withColumn(
        "_entry", F.col("_in_force._entry")
    )

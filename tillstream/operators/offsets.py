"""Topic offsets, consumer group commits and consumer lag."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.dates import epoch_minutes, timestamp_literal
from tillstream.operators.ordered import ordered
from tillstream.operators.skew import Lookup
from tillstream.sources.scratch import materialize

CONSUMER_KEY = ["group_id", "partition_no"]


def find_offset_gaps(messages: DataFrame, block_bits: int = 16) -> DataFrame:
    """Find the ranges of missing offsets between the messages of each partition.

    Offsets are unique, so a block of consecutive offsets has a bounded size regardless of partition size. Gaps
    within a block are found from adjacent messages, and gaps between blocks from each block's first and last message.
    """
    block_keys = ["partition_no", "block"]
    with_block = messages.withColumn("block", F.shiftright("offset_no", block_bits))
    position = F.struct("offset_no", "arrived_at")
    block_window = Window.partitionBy(block_keys).orderBy("offset_no")
    within_block_pairs = with_block.select(
        "partition_no",
        F.lag(position).over(block_window).alias("before"),
        position.alias("after"),
    )

    def build_boundary(offset_agg, arrival_agg):
        return F.struct(
            offset_agg("offset_no").alias("offset_no"),
            arrival_agg("arrived_at", "offset_no").alias("arrived_at"),
        )

    block_bounds = with_block.groupBy(block_keys).agg(
        build_boundary(F.min, F.min_by).alias("after"),
        build_boundary(F.max, F.max_by).alias("last"),
    )
    cross_block_pairs = (
        ordered(materialize(block_bounds), ["partition_no"], ["block"])
        .previous("before", F.col("last"))
        .rows()
    )

    gap_start = F.col("before.offset_no") + 1
    gap_end = F.col("after.offset_no") - 1
    adjacent_pairs = within_block_pairs.unionByName(
        cross_block_pairs.select(within_block_pairs.columns)
    )
    return adjacent_pairs.filter(gap_start <= gap_end).select(
        "partition_no",
        gap_start.alias("gap_from"),
        gap_end.alias("gap_to"),
        (gap_end - gap_start + 1).alias("missing_count"),
        F.col("before.arrived_at").alias("before_at"),
        F.col("after.arrived_at").alias("after_at"),
    )


def latest_commits(commits: DataFrame, keys: list[str] = CONSUMER_KEY) -> DataFrame:
    """Return the latest commit per key, even if an earlier one has a higher offset. Break ties by highest offset."""
    latest = commits.groupBy(keys).agg(
        F.max(F.struct("committed_at", "next_offset")).alias("latest")
    )
    return latest.select(*keys, "latest.*")


def get_unread_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Return one row per message and consumer group (`group_id`) that has not yet consumed it.

    A group with no committed offset for a partition reads it from the beginning. Messages are joined to a lookup
    of their partition's subscribers, which has one entry per consumer group.
    """
    group_ids = positions.agg(F.collect_set("group_id")).scalar()
    subscriptions = (
        messages.select("partition_no").distinct().withColumn("groups", group_ids)
    )
    start_offsets = subscriptions.select(
        "partition_no", F.explode("groups").alias("group_id")
    ).join(positions.select(*CONSUMER_KEY, "next_offset"), CONSUMER_KEY, "left")
    candidates = Lookup(start_offsets, ["partition_no"]).attach(messages)
    return candidates.filter(
        F.isnull("next_offset") | (F.col("offset_no") >= F.col("next_offset"))
    ).drop("next_offset")


def last_offsets(messages: DataFrame) -> DataFrame:
    """Return the highest offset of each partition as `start_after`."""
    return messages.groupBy("partition_no").agg(F.max("offset_no").alias("start_after"))


def split_into_backlogs(
    messages: DataFrame, cutoffs: list[datetime]
) -> list[DataFrame]:
    """Split messages into the backlog at the first cutoff, the increment at each later cutoff, and the remainder.

    At each cutoff, a partition includes all messages up to the highest offset that arrived before that time.
    """
    max_offsets = (
        F.max(
            F.when(F.col("arrived_at") < timestamp_literal(cutoff), F.col("offset_no"))
        )
        for cutoff in cutoffs
    )
    partitions = Lookup(
        messages.groupBy("partition_no").agg(F.array(*max_offsets).alias("ends")),
        ["partition_no"],
    )
    backlog_index = F.size(
        F.filter(
            "ends",
            lambda max_offset: max_offset.isNull() | (max_offset < F.col("offset_no")),
        )
    )
    return [
        partitions.attach(messages).filter(backlog_index == index).drop("ends")
        for index in range(len(cutoffs) + 1)
    ]


def daily_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Return each consumer's last commit per day, with the end offset and lag at that time and a `rewound` flag."""
    dated = commits.withColumn("commit_date", F.col("committed_at").cast("date"))
    daily_commits = materialize(latest_commits(dated, [*CONSUMER_KEY, "commit_date"]))
    commit_events = daily_commits.withColumns(
        {"minute": epoch_minutes("committed_at"), "at": F.col("committed_at")}
    )

    # Exact arrival times matter only in minutes with a commit. Aggregate every other minute to its highest offset.
    minute_keys = ["partition_no", "minute"]
    commit_minutes = Lookup(
        commit_events.select(*minute_keys, F.lit(True).alias("contested")).distinct(),
        minute_keys,
    )
    arrivals = commit_minutes.attach(
        messages.withColumn("minute", epoch_minutes("arrived_at")), "left"
    )
    max_offsets = arrivals.groupBy(
        *minute_keys, F.when(F.col("contested"), F.col("arrived_at")).alias("at")
    ).agg(F.max("offset_no").alias("offset_no"))

    timeline = materialize(max_offsets).unionByName(
        commit_events, allowMissingColumns=True
    )
    ordered_timeline = ordered(timeline, ["partition_no"], ["minute", "at", "group_id"])
    with_end_offset = (
        ordered_timeline.running_max("end_offset", F.col("offset_no") + 1)
        .rows()
        .filter(F.isnotnull("committed_at"))
    )

    lag = F.col("end_offset") - F.col("next_offset")
    previous_offset = F.lag("next_offset").over(
        Window.partitionBy(CONSUMER_KEY).orderBy("commit_date")
    )
    return with_end_offset.select(
        *daily_commits.columns,
        "end_offset",
        F.when(lag < 0, 0).otherwise(lag).alias("offset_lag"),
        F.coalesce(F.col("next_offset") < previous_offset, F.lit(False)).alias(
            "rewound"
        ),
    )

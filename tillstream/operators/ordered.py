"""Skew-aware window functions for keys too large for one task.

A standard window sorts all rows of a key in one task. Here, hot keys are range-partitioned into slices, and each
slice is windowed independently. State from preceding slices, such as their sum or last value, comes from a
summary with one row per slice. Steps that do not depend on each other share the same summary.
All other keys use a standard window with a single shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.operators.skew import find_hot_keys, get_shuffle_partitions
from tillstream.sources.scratch import materialize


def ordered(
    rows: DataFrame, keys: list[str], order: list[str], census: DataFrame | None = None
) -> "Ordered":
    """Order rows within each key, or globally if `keys` is empty. `order` should have no ties.

    If given, `census` is used to detect hot keys: a subset of the key columns from a table cheaper to scan than `rows`.
    """
    hot_keys = find_hot_keys(rows.select(keys) if census is None else census)
    if hot_keys is None:
        return Ordered(rows, keys, order)
    hot_rows, other_rows = hot_keys.split(rows)
    slices = hot_rows.repartitionByRange(
        4 * get_shuffle_partitions(rows), *keys, *order
    )
    # Range boundaries are sampled, so materialize the slices to keep them stable across later steps and retries.
    sliced = materialize(slices.withColumn("_slice", F.spark_partition_id()))
    # Wrap the keys in a struct to make joins null-safe, matching how windows group null keys.
    return Ordered(
        other_rows, keys, order, sliced.withColumn("_key", F.struct(F.lit(0), *keys))
    )


class _PendingColumn(NamedTuple):
    """A deferred column that combines a slice-local result (`own`) with a `carry` from the slice summaries."""

    name: str
    own: Column
    summary: Column
    carry: Column
    combine: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Ordered:
    """A builder for window columns over rows ordered within each key. Call `rows` to get the result."""

    whole: DataFrame
    keys: list[str]
    order: list[str]
    sliced: DataFrame | None = None
    backwards: bool = False
    placed_by: list[str] | None = None
    steps: tuple[_PendingColumn, ...] = ()

    def rows(self) -> DataFrame:
        return (
            self.whole
            if self.sliced is None
            else self.whole.unionByName(self._stepped().drop("_key", "_slice"))
        )

    def reversed(self) -> "Ordered":
        """Reverse the sort order, so that subsequent methods use following rows instead of preceding ones."""
        return replace(self, backwards=not self.backwards)

    def with_column(self, name: str, value: Column) -> "Ordered":
        """Add a column that depends only on the current row."""
        sliced = (
            None if self.sliced is None else self._stepped().withColumn(name, value)
        )
        return replace(
            self, whole=self.whole.withColumn(name, value), sliced=sliced, steps=()
        )

    def previous(
        self, name: str, value: Column, within: tuple[str, ...] = ()
    ) -> "Ordered":
        """Add the previous row's value (lag). `within` lists extra partition columns, which must be non-null."""
        wrapped = F.struct(value.alias("value"))
        return self._add(
            name,
            in_window=lambda window: F.lag(wrapped).over(window),
            of_slice=self._last_value(wrapped),
            across_slices=_last_preceding_value,
            combine=lambda local, carry: F.coalesce(local, carry)["value"],
            within=within,
        )

    def latest(self, name: str, value: Column) -> "Ordered":
        """Add the last non-null value up to and including the current row (forward fill)."""
        return self._add(
            name,
            in_window=lambda window: F.last(value, ignorenulls=True).over(
                _cumulative_frame(window, 0)
            ),
            of_slice=self._last_value(value),
            across_slices=_last_preceding_value,
            combine=F.coalesce,
        )

    def running_sum(self, name: str, value: Column) -> "Ordered":
        """Add the running sum up to and including the current row."""
        return self._running(name, value, F.sum, _add_ignoring_null)

    def running_max(self, name: str, value: Column) -> "Ordered":
        """Add the running maximum up to and including the current row."""
        return self._running(name, value, F.max, F.greatest)

    def numbered(self, name: str) -> "Ordered":
        """Add the 1-based row number within each key."""
        return self.running_sum(name, F.lit(1))

    def key_sum(self, name: str, value: Column) -> "Ordered":
        """Add the sum over all rows with the same key."""
        return self._add(
            name,
            in_window=lambda window: F.sum(value).over(
                _cumulative_frame(window, Window.unboundedFollowing)
            ),
            of_slice=F.sum(value),
            across_slices=lambda summary, slices: F.sum(summary).over(
                _cumulative_frame(slices, Window.unboundedFollowing)
            ),
            combine=lambda local, carry: F.coalesce(carry, local),
        )

    def _running(self, name: str, value: Column, aggregate, combine) -> "Ordered":
        return self._add(
            name,
            in_window=lambda window: aggregate(value).over(
                _cumulative_frame(window, 0)
            ),
            of_slice=aggregate(value),
            across_slices=lambda summary, slices: aggregate(summary).over(
                _cumulative_frame(slices, -1)
            ),
            combine=combine,
        )

    def _last_value(self, value: Column) -> Column:
        last_by = F.min_by if self.backwards else F.max_by
        return last_by(value, F.when(value.isNotNull(), F.struct(*self.order)))

    def _window(self, keys: list[str], order: list[str]) -> WindowSpec:
        return Window.partitionBy(keys).orderBy(
            *map(F.desc if self.backwards else F.asc, order)
        )

    def _add(
        self,
        name: str,
        in_window: Callable[[WindowSpec], Column],
        of_slice: Column,
        across_slices: Callable[[Column, WindowSpec], Column],
        combine: Callable[[Column, Column], Column],
        within: tuple[str, ...] = (),
    ) -> "Ordered":
        """Add a column that combines the local window result with the value carried over from other slices."""
        local_result = in_window(self._window([*self.keys, *within], self.order))
        unsliced = self.whole.withColumn(name, local_result).withColumn(
            name, combine(F.col(name), F.lit(None))
        )
        if self.sliced is None:
            return replace(self, whole=unsliced)

        sliced, steps, slice_keys = self.sliced, self.steps, ["_key", *within, "_slice"]
        if slice_keys != self.placed_by or any(
            step.name in f"{name} {of_slice}" for step in steps
        ):
            sliced, steps = self._stepped(), ()
        carry = across_slices(
            F.col(f"_{name}"), self._window(["_key", *within], ["_slice"])
        )
        step = _PendingColumn(
            name,
            in_window(self._window(slice_keys, self.order)),
            of_slice,
            carry,
            combine,
        )
        return replace(
            self,
            whole=unsliced,
            sliced=sliced,
            placed_by=slice_keys,
            steps=(*steps, step),
        )

    def _stepped(self) -> DataFrame:
        """Return the sliced rows with all pending steps applied."""
        if not self.steps:
            return self.sliced
        steps_by_carry_col = {f"_{step.name}": step for step in self.steps}
        summaries = self.sliced.groupBy(self.placed_by).agg(
            *(s.summary.alias(name) for name, s in steps_by_carry_col.items())
        )
        # Pin the partition count: hot-key rows compress so well that Spark would otherwise coalesce the slices.
        return (
            self.sliced.repartition(
                get_shuffle_partitions(self.sliced), *self.placed_by
            )
            .withColumns({step.name: step.own for step in self.steps})
            .join(
                summaries.withColumns(
                    {name: step.carry for name, step in steps_by_carry_col.items()}
                ),
                self.placed_by,
                "left",
            )
            .withColumns(
                {
                    step.name: step.combine(F.col(step.name), F.col(name))
                    for name, step in steps_by_carry_col.items()
                }
            )
            .drop(*steps_by_carry_col)
        )


def _cumulative_frame(window: WindowSpec, end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, end)


def _last_preceding_value(summary: Column, slices: WindowSpec) -> Column:
    return F.last(summary, ignorenulls=True).over(_cumulative_frame(slices, -1))


def _add_ignoring_null(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)

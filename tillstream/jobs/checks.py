"""Data quality checks that run on a job's output before it is published."""

from collections.abc import Callable

from pyspark.sql import DataFrame


class RowCountError(RuntimeError):
    """Raised when a job's output row count does not match its input row count."""


def expect_row_count(expected: int) -> Callable[[DataFrame], None]:
    def check_row_count(output_df: DataFrame) -> None:
        actual = output_df.count()
        if actual != expected:
            raise RowCountError(
                f"wrote {actual} rows for an input of {expected}; the output is not published"
            )

    return check_row_count

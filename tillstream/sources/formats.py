"""File formats: typed Parquet for job-managed tables, and CSV for the export and the payment store."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstream.schema import HEADER_NAMES, STORE_HEADER, require_columns, string_schema
from tillstream.session import temporary_setting

# Escape quotes by doubling them and preserve whitespace. Spark's defaults would use backslashes and trim.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Without `charToEscapeQuoteEscaping`, the reader drops a NUL character next to a quote.
_CSV_READ_OPTIONS = _CSV_OPTIONS | {
    "charToEscapeQuoteEscaping": '"',
    "enforceSchema": "false",
}
# Multiline CSV files cannot be split across tasks, so limit each file to about 100 MB.
_CSV_WRITE_OPTIONS = _CSV_OPTIONS | {
    "emptyValue": "",
    "lineSep": "\n",
    "maxRecordsPerFile": "1000000",
}
# A task writing to fewer partitions than this keeps a writer open for each. Otherwise it sorts its rows in memory.
_OPEN_FILES = 8


@dataclass(frozen=True)
class Parquet:
    """Parquet format with an explicit schema and optional partition columns."""

    schema: str
    partition_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, path: str) -> None:
        columns = [
            F.col(field.name).cast(field.dataType)
            for field in StructType.fromDDL(self.schema)
        ]
        with temporary_setting(
            df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_FILES
        ):
            df.select(columns).write.partitionBy(list(self.partition_by)).parquet(path)

    def load(self, reader, path: str | list[str]) -> DataFrame:
        """Load Parquet files with a batch or streaming reader."""
        return (
            reader.schema(self.schema)
            .format("parquet")
            .load(path)
            .select(StructType.fromDDL(self.schema).names)
        )


@dataclass(frozen=True)
class CsvFormat:
    """UTF-8 CSV with a header in every file. Strings round-trip unchanged, but nulls are read back as ''."""

    header: dict[str, str]

    @property
    def schema(self) -> str:
        return string_schema(self.header)

    def write(self, df: DataFrame, path: str) -> None:
        df.select(*self.header).toDF(*self.header.values()).write.options(
            **_CSV_WRITE_OPTIONS
        ).csv(path)

    def load(self, reader, path: str | list[str]) -> DataFrame:
        """Load CSV files with a batch or streaming reader. A header mismatch fails the job."""
        reader = reader.schema(string_schema(self.header.values())).options(
            **_CSV_READ_OPTIONS
        )
        df = reader.csv(path, multiLine=True, lineSep="\n")
        return df.select(
            *(
                F.coalesce(df[csv_name], F.lit("")).alias(name)
                for name, csv_name in self.header.items()
            )
        )


STORE_CSV = CsvFormat(STORE_HEADER)


def read_csv(
    spark: SparkSession,
    path: str,
    header: dict[str, str] = HEADER_NAMES,
    multiline: bool = True,
) -> DataFrame:
    """Read external CSV files that share a header (by default the transaction export's), with '' for empty values.

    Columns are matched by name in any order; extra columns are ignored. If no value contains a line break,
    `multiline=False` lets Spark split large files across tasks.
    """
    df = spark.read.options(**_CSV_READ_OPTIONS).csv(path, multiLine=multiline)
    require_columns(df, header.values())
    return df.select(
        *(df[csv_name].alias(name) for name, csv_name in header.items())
    ).fillna("")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame, using `limit(0)` so the optimiser knows it is empty."""
    return spark.createDataFrame([], schema).limit(0)

"""Output tables stored as plain directories that any reader can open, with idempotent writes for crash recovery.

Each write is staged in a hidden directory and published by a rename, so a table's directory contains only its
current rows. Each table supports one writer at a time and requires a file system with atomic renames, such as HDFS.

Replaced files are deleted only if the current run wrote them. Files from earlier runs are moved to a hidden
directory next to the table, and `retired` lists them for the operator's retention policy.
"""

import uuid
from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame

from tillstream.sources.folder import Folder
from tillstream.sources.formats import STORE_CSV, CsvFormat, Parquet, create_empty_df
from tillstream.sources.inputs import create_file_stream_reader
from tillstream.sources.scratch import materialize, scratch_scope

# Name of the marker that identifies directories written by the current run.
_OWN = f"_run-{uuid.uuid4().hex}"

# URL-encoded labels never contain "+", so external readers see the backfill as a batch while streams skip it.
_APPENDED = "batch=[^+]*"
_BACKFILL = "batch=+backfill"


def _url_encode(label: str) -> str:
    return quote(label, safe="")


class _BaseTable:
    def __init__(self, folder: Folder, file_format: Parquet | CsvFormat):
        self.folder = folder
        self.files = file_format
        self.spark = folder.spark
        self._work = folder.parent / f".{folder.name}.work"

    def retired(self) -> list[str]:
        """Return the paths of replaced files from earlier runs, which are no longer read."""
        return [(self._work / name).path for name in self._work.glob("retired/*")]

    def _stage(self, df: DataFrame) -> Folder:
        staging_dir = self._work / f"staged-{uuid.uuid4().hex}"
        self.files.write(df, staging_dir.path)
        (staging_dir / _OWN).create()
        return staging_dir

    def _retire(self, replaced_dir: Folder) -> None:
        is_current_run = (replaced_dir / _OWN).exists()
        retired_dir = self._work / "retired" / uuid.uuid4().hex
        replaced_dir.rename_to(retired_dir)
        if is_current_run:
            retired_dir.remove()

    def _load(self, names: list[str], base_dir: Folder | None = None) -> DataFrame:
        if not names:
            return create_empty_df(self.spark, self.files.schema)
        base_dir = base_dir or self.folder
        return self.files.load(
            self.spark.read.option("basePath", base_dir.path),
            [(base_dir / name).path for name in names],
        )


class AppendTable(_BaseTable):
    """A table built by appending labelled batches, each in its own `batch=<label>` directory."""

    def exists(self) -> bool:
        return bool(self.labels())

    def labels(self) -> list[str]:
        return [
            unquote(name.removeprefix("batch=")) for name in self.folder.glob(_APPENDED)
        ]

    def has(self, label: str) -> bool:
        return (self.folder / self._name(label)).exists()

    def append(self, label: str, df: DataFrame) -> None:
        """Append a batch, unless one with this label already exists."""
        if not self.has(label):
            self._stage(df).rename_to(self.folder / self._name(label))

    def withdraw(self, label: str) -> None:
        self._retire(self.folder / self._name(label))

    def read(self) -> DataFrame:
        return self._load(self.folder.glob(_APPENDED))

    def read_batch(self, *labels: str) -> DataFrame:
        return self._load(list(map(self._name, labels)))

    def stream(self) -> DataFrame:
        """Stream existing and newly appended rows in micro-batches of bounded size."""
        return self.files.load(
            create_file_stream_reader(self.spark), (self.folder / _APPENDED).path
        )

    @staticmethod
    def _name(label: str) -> str:
        return f"batch={_url_encode(label)}"


class SnapshotTable(_BaseTable):
    """A table that is overwritten in full, with its data files directly in the table directory.

    The previous snapshot is kept in a hidden directory. Reads fall back to it if a job crashes between the two
    renames of an overwrite.
    """

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        stamp: str = "",
    ) -> None:
        """Publish a new snapshot. If `check` raises on the staged data, the current snapshot is left unchanged."""
        if self.folder.glob("*") and not self.folder.glob("_stamp-*"):
            raise FileExistsError(
                f"{self.folder.path} holds other files than a published table"
            )
        staging_dir = self._stage(df)
        previous_dir = self._work / "previous"
        if check:
            check(self.files.load(self.spark.read, staging_dir.path))
        (staging_dir / f"_stamp-{_url_encode(stamp or uuid.uuid4().hex)}").create()
        if self.folder.exists():
            if previous_dir.exists():
                self._retire(previous_dir)
            self.folder.rename_to(previous_dir)
        staging_dir.rename_to(self.folder)

    def stamp(self) -> str | None:
        """Return the snapshot's version stamp (random by default), or None if nothing has been published."""
        return next(
            (
                unquote(name.removeprefix("_stamp-"))
                for name in self._current().glob("_stamp-*")
            ),
            None,
        )

    def exists(self) -> bool:
        return self.stamp() is not None

    def read(self) -> DataFrame:
        return (
            self.files.load(self.spark.read, self._current().path)
            if self.exists()
            else self._load([])
        )

    def _current(self) -> Folder:
        return self.folder if self.folder.exists() else self._work / "previous"


class PartitionedTable(_BaseTable):
    """A table that overwrites individual partitions, leaving the files of all other partitions untouched.

    An update is committed once it is complete in the hidden pending directory. Its partitions are then moved into
    place, by the next update if this one is interrupted. Partition values must be non-null integers or plain words
    from a bounded domain, such as calendar periods.
    """

    def has(self, label: str) -> bool:
        return any(
            (self._work / state / _url_encode(label)).exists()
            for state in ("applied", "pending")
        )

    def read(self, partitions: Iterable[tuple] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing any others."""
        requested_paths = (
            None if partitions is None else set(map(self._subfolder, partitions))
        )
        published_paths = self._held(self.folder, requested_paths)
        for update_dir in self._pending():
            pending_paths = self._held(update_dir, requested_paths)
            return self._load(sorted(published_paths - pending_paths)).union(
                self._load(sorted(pending_paths), update_dir)
            )
        return self._load(sorted(published_paths))

    def partitions(self) -> list[tuple[str, ...]]:
        """List the table's partitions as tuples of string values."""
        paths = set().union(
            *(self._held(base_dir) for base_dir in (self.folder, *self._pending()))
        )
        return [
            tuple(segment.partition("=")[2] for segment in path.split("/"))
            for path in sorted(paths)
        ]

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        return [
            tuple(row)
            for row in df.select(*self.files.partition_by).distinct().collect()
        ]

    def replace_partitions(
        self, label: str, df: DataFrame, emptied: Iterable[tuple] = ()
    ) -> None:
        """Atomically overwrite the partitions present in `df`, and truncate any others listed in `emptied`.

        The update is skipped if its label is already committed.
        """
        if not self.has(label):
            staging_dir = self._stage(df.hint("rebalance", *self.files.partition_by))
            self._place_pending()
            for path in self._held(
                self.folder,
                set(map(self._subfolder, emptied)) - self._held(staging_dir),
            ):
                (staging_dir / path).create()
            staging_dir.rename_to(self._work / "pending" / _url_encode(label))
        self._place_pending()

    def merge(
        self,
        label: str,
        changes_df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by `changes_df` with `combine(existing_df, changes_df)`."""
        with scratch_scope(self.spark):
            # Materialize even if the label is committed: a streaming aggregation saves its state only when consumed.
            changes_df = materialize(changes_df)
            if affected_partitions := self.partitions_of(changes_df):
                self.replace_partitions(
                    label,
                    combine(self.read(affected_partitions), changes_df),
                    emptied=affected_partitions,
                )

    def upsert(self, label: str, changes_df: DataFrame, keys: list[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. Key comparison is null-safe."""

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            join_condition = [
                existing_df[key].eqNullSafe(updates_df[key]) for key in keys
            ]
            return existing_df.join(
                updates_df, join_condition, "left_anti"
            ).unionByName(updates_df)

        self.merge(label, changes_df, apply_upsert)

    def _subfolder(self, partition: tuple) -> str:
        return "/".join(
            f"{name}={value}" for name, value in zip(self.files.partition_by, partition)
        )

    def _held(
        self, base_dir: Folder, requested_paths: set[str] | None = None
    ) -> set[str]:
        """Return the relative partition paths that exist under `base_dir`, limited to `requested_paths` if given."""
        if requested_paths is None:
            return set(
                base_dir.glob(self._subfolder(("*",) * len(self.files.partition_by)))
            )
        return {path for path in requested_paths if (base_dir / path).exists()}

    def _pending(self) -> list[Folder]:
        """Return the updates (at most one) that are committed but not fully applied, for example after a crash."""
        return [self._work / name for name in self._work.glob("pending/*")]

    def _place_pending(self) -> None:
        for update_dir in self._pending():
            is_current_run = (update_dir / _OWN).exists()
            for path in self._held(update_dir):
                if is_current_run:
                    (update_dir / path / _OWN).create()
                if (self.folder / path).exists():
                    self._retire(self.folder / path)
                (update_dir / path).rename_to(self.folder / path)
            update_dir.rename_to(self._work / "applied" / update_dir.name)


class PaymentStore(AppendTable):
    """The CSV payment store, made up of batches appended by streams and one replaceable `backfill` snapshot.

    `stream` reads only the appended batches.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder, STORE_CSV)
        self.backfill = open_payment_snapshot(folder / _BACKFILL)

    def exists(self) -> bool:
        return super().exists() or self.backfill.exists()

    def stamp(self) -> str:
        """Return a version stamp that changes whenever the contents change."""
        return uuid.uuid5(
            uuid.NAMESPACE_URL,
            repr([self.folder.path, self.backfill.stamp(), *self.labels()]),
        ).hex

    def read(self) -> DataFrame:
        return super().read().union(self.backfill.read())


def open_payment_snapshot(folder: Folder) -> SnapshotTable:
    """Open a CSV snapshot table of payments, such as the one shared with the reports."""
    return SnapshotTable(folder, STORE_CSV)

"""A store of versioned Parquet tables with atomic commits.

Each write goes to a new folder. It is committed by a small numbered manifest that lists the
table's folders, and readers use the manifest with the highest version::

    price/rows-5f3a.../part=202503/*.parquet
    price/_versions/00000002.json

A job that fails before committing leaves the table unchanged, and a DataFrame read before a commit
remains valid after it. Only affected partitions are rewritten. Files are never deleted;
``Store.unused_folders`` lists what a retention job can remove. Each table supports a single writer
at a time.

A plain ``<table>.parquet`` in the store root is treated as the table's initial version, so any
folder of Parquet exports can be opened as a store.
"""

from __future__ import annotations

import datetime
import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerloom.functions.dates import in_date_range
from tickerloom.operators import changes
from tickerloom.scratch import materialize
from tickerloom.sources.files import Folder
from tickerloom.tables import TableSpec

_PARTITION_COLUMN = "part"

# Selects partitions by value, or by a DataFrame of rows that belong to them. None selects all.
PartitionFilter = DataFrame | Collection[str] | None


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""


@dataclass(frozen=True)
class _TableVersion:
    """A table snapshot. ``batch`` is the ID of the most recently appended streaming batch."""

    number: int = 0
    folders: Sequence[str] = ()
    batch: str | None = None

    @property
    def exists(self) -> bool:
        return self.number > 0 or bool(self.folders)


class Store:
    """Versioned tables under a root folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.path

    def has(self, table: TableSpec) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self._current(table).exists

    def create(self, table: TableSpec) -> None:
        """Create an empty table if it does not exist."""
        version = self._current(table)
        if not version.exists:
            self._publish(table, version, [])

    def clone(self, root: str, tables: Iterable[TableSpec]) -> Store:
        """Shallow-clone ``tables`` into a new store at ``root``, sharing their data files."""
        cloned_store = Store(self.spark, root)
        for table in tables:
            cloned_store._publish(table, _TableVersion(), self._existing(table).folders)
        return cloned_store

    def read(self, table: TableSpec, near: PartitionFilter = None) -> DataFrame:
        """Read the table. With ``near``, scan only folders that may contain those partitions."""
        return self._scan_near(table, self._existing(table), near)

    def read_days(
        self,
        table: TableSpec,
        start_date: datetime.date | None,
        end_date: datetime.date | None,
    ) -> DataFrame:
        """Read the rows in an inclusive date range, pruning monthly partitions outside it."""
        start_month, end_month = (
            day.year * 100 + day.month
            for day in (start_date or datetime.date.min, end_date or datetime.date.max)
        )
        partitions = filter(None, self.folders(table).values())
        months = [
            name
            for name in partitions
            if name.isdigit() and start_month <= int(name) <= end_month
        ]
        in_range = in_date_range(table.dated_by, start_date, end_date)
        return self.read(table, months if start_date or end_date else None).filter(
            in_range
        )

    def folders(self, table: TableSpec) -> dict[str, str | None]:
        """Map each immutable data folder to its partition value, or None if unpartitioned."""
        return {
            folder: _parse_partition_value(folder)
            for folder in self._existing(table).folders
        }

    def replace(self, table: TableSpec, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        version = self._current(table)
        self._publish(table, version, self._write(table, df))

    def clear(self, table: TableSpec) -> None:
        """Truncate the table."""
        self._publish(table, self._current(table), [])

    def append(
        self, table: TableSpec, df: DataFrame, batch_id: str | None = None
    ) -> DataFrame:
        """Append rows, matching columns by name, and return them as stored.

        Streaming writers pass ``batch_id`` so that replaying the last batch is idempotent.
        """
        version = self._current(table)
        if batch_id is not None and batch_id == version.batch:
            return _conform_to_schema(table, df)
        new_folders = self._write(table, df)
        if new_folders or not version.exists:
            self._publish(table, version, [*version.folders, *new_folders], batch_id)
        return self._scan(table, new_folders)

    def insert_missing(self, table: TableSpec, df: DataFrame) -> DataFrame:
        """Insert and return the rows whose key is not already in the table."""
        existing_df = self._scan_near(table, self._current(table), df)
        return self.append(table, changes.filter_new_rows(df, existing_df, table.key))

    def upsert(
        self, table: TableSpec, df: DataFrame, version: str | None = None
    ) -> None:
        """Insert or update rows by key. See ``changes.upsert`` for the merge semantics."""
        current_version = self._current(table)
        if any(map(_parse_partition_value, current_version.folders)):
            # The input is read twice: for partition pruning and for change detection.
            df = materialize(df)
        existing_df = self._scan_near(table, current_version, df)
        self.create(table)
        self.apply(
            table,
            materialize(
                changes.get_upsert_changes(existing_df, df, table.key, version)
            ),
        )

    def apply(self, table: TableSpec, df: DataFrame) -> None:
        """Write the rows whose ``outcome`` is insert or update in a single commit.

        Inserts are appended, and only partitions containing an update are rewritten. Nothing is
        written if there are no inserts or updates.
        """
        changed_df = df.filter(F.col("outcome").isin("insert", "update"))
        is_update = F.col("outcome") == "update"
        change_count, updated_partitions = changed_df.agg(
            F.count("*"), F.collect_set(F.when(is_update, partition_expr(table)))
        ).first()

        def merge_changes(existing_df: DataFrame) -> DataFrame:
            unchanged_df = changes.filter_new_rows(
                existing_df, changed_df.filter(is_update), table.key
            )
            return unchanged_df.unionByName(changed_df.select(*table.columns))

        if change_count:
            self.rewrite(table, merge_changes, updated_partitions)

    def update(
        self, table: TableSpec, assignments: Mapping[str, Column], where: Column
    ) -> None:
        """Apply ``assignments`` to the rows matching ``where``, like SQL UPDATE."""
        if affected_partitions := list_partitions(
            table, self.read(table).filter(where)
        ):
            self.rewrite(
                table,
                lambda df: changes.update_columns(df, assignments, where),
                affected_partitions,
            )

    def delete(self, table: TableSpec, keys_df: DataFrame) -> None:
        """Delete the rows that match a row of ``keys_df`` on all of its columns."""
        matched_df = self.read(table).join(keys_df, keys_df.columns, "left_semi")
        if affected_partitions := list_partitions(table, matched_df):
            self.rewrite(
                table,
                lambda df: df.join(keys_df, keys_df.columns, "left_anti"),
                affected_partitions,
            )

    def rewrite(
        self,
        table: TableSpec,
        transform: Callable[[DataFrame], DataFrame],
        near: PartitionFilter = None,
    ) -> None:
        """Rewrite the partitions selected by ``near`` (default: all) by applying ``transform``."""
        version = self._current(table)
        partitions = (
            list_partitions(table, near) if isinstance(near, DataFrame) else near
        )
        affected_folders = (
            _prune_partition_folders(version, partitions)
            if partitions is None or partitions
            else []
        )
        self._swap(
            table,
            version,
            affected_folders,
            transform(self._scan(table, affected_folders)),
        )

    def compact(self, table: TableSpec) -> None:
        """Compact every partition that appends have fragmented across multiple folders."""
        version = self._current(table)
        folder_counts = Counter(map(_parse_partition_value, version.folders))
        if fragmented_folders := [
            path
            for path in version.folders
            if folder_counts[_parse_partition_value(path)] > 1
        ]:
            self._swap(
                table,
                version,
                fragmented_folders,
                self._scan(table, fragmented_folders),
            )

    def unused_folders(self, table: TableSpec) -> list[str]:
        """List the table's folders that were superseded or orphaned by an interrupted job.

        They are safe to delete once no running job or clone of this store reads them.
        """
        in_use = set(self._current(table).folders)
        unused = []
        for name in self._folder.names(table.name):
            if name.startswith("rows-"):
                data_folders = self._folders_of(table, f"{table.name}/{name}")
                if in_use.isdisjoint(data_folders):
                    unused.append(f"{self.root}/{table.name}/{name}")
                else:
                    unused.extend(path for path in data_folders if path not in in_use)
        return unused

    def _current(self, table: TableSpec) -> _TableVersion:
        versions_dir = f"{table.name}/_versions"
        manifest_names = [
            name for name in self._folder.names(versions_dir) if name.endswith(".json")
        ]
        if not manifest_names:
            export_name = f"{table.name}.parquet"
            return _TableVersion(
                folders=(
                    [f"{self.root}/{export_name}"]
                    if self._folder.has(export_name)
                    else []
                )
            )
        manifest = json.loads(
            self._folder.read_text(f"{versions_dir}/{manifest_names[-1]}")
        )
        owned_folders = [f"{self.root}/{folder}" for folder in manifest["folders"]]
        return _TableVersion(
            manifest["version"],
            [*manifest["shared"], *owned_folders],
            manifest["batch"],
        )

    def _existing(self, table: TableSpec) -> _TableVersion:
        version = self._current(table)
        if not version.exists:
            raise MissingTableError(f"no table {table.name} in {self.root}")
        return version

    def _swap(
        self,
        table: TableSpec,
        version: _TableVersion,
        old_folders: Sequence[str],
        df: DataFrame,
    ) -> None:
        retained_folders = sorted(set(version.folders) - set(old_folders))
        self._publish(table, version, [*retained_folders, *self._write(table, df)])

    def _publish(
        self,
        table: TableSpec,
        previous: _TableVersion,
        folders: Sequence[str],
        batch_id: str | None = None,
    ) -> None:
        # Record folders under the root as relative paths so that the store can be relocated.
        root_prefix = f"{self.root}/"
        manifest = {
            "version": previous.number + 1,
            "schema": table.ddl,
            "folders": [
                path.removeprefix(root_prefix)
                for path in folders
                if path.startswith(root_prefix)
            ],
            "shared": [path for path in folders if not path.startswith(root_prefix)],
            "batch": batch_id or previous.batch,
        }
        manifest_path = f"{table.name}/_versions/{manifest['version']:08d}.json"
        self._folder.publish_text(manifest_path, json.dumps(manifest, indent=1))

    def _scan(self, table: TableSpec, folders: Sequence[str]) -> DataFrame:
        if not folders:
            # The optimizer recognizes an empty local relation and eliminates joins against it.
            return _conform_to_schema(
                table, self.spark.sql("VALUES (0)").limit(0).select()
            )
        return self.spark.read.schema(table.ddl).parquet(*folders)

    def _scan_near(
        self, table: TableSpec, version: _TableVersion, near: PartitionFilter
    ) -> DataFrame:
        if isinstance(near, DataFrame):
            near = (
                list_partitions(table, near)
                if any(map(_parse_partition_value, version.folders))
                else None
            )
        return self._scan(table, _prune_partition_folders(version, near))

    def _write(self, table: TableSpec, df: DataFrame) -> list[str]:
        write_dir = f"{table.name}/rows-{uuid.uuid4().hex}"
        df = _conform_to_schema(table, df)
        if table.partition is None:
            writer = df.write
        else:
            # Rebalancing splits large partitions across tasks and writes small ones as a single
            # file. Sorting by key lets readers skip row groups.
            writer = (
                df.withColumn(_PARTITION_COLUMN, partition_expr(table))
                .hint("rebalance", _PARTITION_COLUMN)
                .sortWithinPartitions(_PARTITION_COLUMN, *table.key)
                .write.partitionBy(_PARTITION_COLUMN)
            )
        writer.parquet(f"{self.root}/{write_dir}")
        return self._folders_of(table, write_dir)

    def _folders_of(self, table: TableSpec, write_dir: str) -> list[str]:
        path = f"{self.root}/{write_dir}"
        if table.partition is None:
            return [path]
        return [
            f"{path}/{name}"
            for name in self._folder.names(write_dir)
            if _parse_partition_value(name)
        ]


def partition_expr(table: TableSpec) -> Column:
    """Build the expression that computes a row's partition value as a string."""
    return F.coalesce(F.expr(table.partition or "NULL").cast("string"), F.lit("none"))


def list_partitions(table: TableSpec, df: DataFrame) -> list[str]:
    """Collect the table's distinct partition values for the rows in ``df``."""
    return df.agg(F.collect_set(partition_expr(table))).first()[0]


def _prune_partition_folders(
    version: _TableVersion, partitions: Collection[str] | None
) -> list[str]:
    selected = None if partitions is None else {None, *partitions}
    return [
        path
        for path in version.folders
        if selected is None or _parse_partition_value(path) in selected
    ]


def _parse_partition_value(folder: str) -> str | None:
    column, _, value = folder.rpartition("/")[2].partition("=")
    return value if column == _PARTITION_COLUMN else None


def _conform_to_schema(table: TableSpec, df: DataFrame) -> DataFrame:
    """Cast ``df`` to the table schema. Missing columns become null; extra ones raise an error."""
    input_cols = set(df.columns)
    if extra_cols := input_cols - set(table.columns):
        raise ValueError(f"table {table.name} has no columns {sorted(extra_cols)}")
    column_exprs = {
        name: f"`{name}`" if name in input_cols else "NULL" for name in table.columns
    }
    if table.row_id is not None:
        key_sql = ", ".join(column_exprs[name] for name in table.key)
        surrogate_key = f"shiftrightunsigned(xxhash64({key_sql}), 1)"
        column_exprs[table.row_id] = (
            f"coalesce({column_exprs[table.row_id]}, {surrogate_key})"
        )
    return df.selectExpr(
        *(
            f"CAST({column_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in table.types.items()
        )
    )

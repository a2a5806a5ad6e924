"""A versioned Parquet table store with atomic multi-table commits.

A job writes into new folders and then publishes one small manifest that lists each table's folders::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_versions/000000000007.json

Readers use the latest manifest, so they never see partial writes. Nothing is overwritten or deleted, and a job
writes only the rows that it inserts or updates. Changes are merged on read until the table is explicitly
compacted. The store assumes a single writer at a time.
"""

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import chain, pairwise, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import Table, Tables
from skyledger.operators import merge
from skyledger.operators.key_filter import apply_bloom_filter
from skyledger.session import rebind_with_settings
from skyledger.sources import filesystem
from skyledger.sources.scratch import create_scratch_folder
from skyledger.sources.tables import LazyTables, create_empty_df

logger = logging.getLogger(__name__)

# Version column that orders changes to the same key.
CHANGE_ORDER = "_version"

# Name of the compaction job, which rewrites tables without changing their content.
COMPACTION = "compact"

# Spark sorts rows by output partition before writing, unless the open writer limit exceeds the partition count.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "3"}


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry: ``folders`` hold its base rows, and ``changes`` hold subsequent upserts.

    ``marks`` holds metadata that jobs record about the table's content. It is cleared when the table is reset.
    """

    schema: str
    key: list[str]
    kept: list[str]
    folders: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    marks: dict = field(default_factory=dict)

    @property
    def writes(self) -> list[str]:
        return [*self.folders, *self.changes]


class Snapshot(Mapping[str, DataFrame]):
    """The tables of a store at one version, with the publishing job's commit metadata in ``note``."""

    def __init__(
        self,
        store: "TableStore",
        version: int,
        files: dict[str, TableFiles],
        note: dict,
    ):
        self.store = store
        self.version = version
        self.files = files
        self.note = note

    def __getitem__(self, name: str) -> DataFrame:
        return self.merged(name, lambda df: df)

    def __contains__(self, name: object) -> bool:
        return name in self.files

    def __iter__(self) -> Iterator[str]:
        return iter(self.files)

    def __len__(self) -> int:
        return len(self.files)

    @property
    def identity(self) -> str:
        """A fingerprint that is equal for two snapshots only if they reference the same files."""
        writes = {name: files.writes for name, files in self.files.items()}
        return hashlib.sha256(json.dumps(writes, sort_keys=True).encode()).hexdigest()

    def merged(
        self, name: str, prefilter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``prefilter`` to a table's base rows and changes, then merge them.

        If ``prefilter`` keeps a version of a row, it must keep all later versions.
        """
        files = self.files[name]
        base_rows = prefilter(self.store.read_folders(files.schema, files.folders))
        if not files.changes:
            return base_rows
        changes = prefilter(self.read_writes(name, files.changes))
        if len(files.changes) > 1:
            changes = merge.latest(changes, files.key, [CHANGE_ORDER], files.kept)
        return merge.upsert(base_rows, changes, files.key, files.kept)

    def filled(self) -> Tables:
        """Return ``all_writes`` for each table with at least one write, even an empty one."""
        return LazyTables(
            (name for name, files in self.files.items() if files.writes),
            self.all_writes,
        )

    def read_writes(self, name: str, folders: list[str]) -> DataFrame:
        return self.store.read_folders(
            f"{self.files[name].schema}, {CHANGE_ORDER} int", folders
        )

    def all_writes(self, name: str) -> DataFrame:
        """Return the union of a table's base rows and changes. This is cheaper than merging for key lookups."""
        return self.read_writes(name, self.files[name].writes)

    def new_writes(self, previous: "Snapshot", name: str) -> list[str]:
        """Return the folders that this version appended or upserted to a table."""
        if name not in self or self.note.get("job") == COMPACTION:
            return []
        old_folders = set(previous.files[name].writes) if name in previous else set()
        return [
            folder for folder in self.files[name].writes if folder not in old_folders
        ]

    def written_since(self, identity: str, name: str) -> DataFrame | None:
        """Return the rows written to a table after the snapshot with ``identity``, or None if it is not found."""
        folders = []
        if identity == self.identity:
            return self.read_writes(name, folders)
        for current, previous in pairwise(
            chain([self], self.store.history(before=self.version))
        ):
            folders += current.new_writes(previous, name)
            if previous.identity == identity:
                return self.read_writes(name, sorted(set(folders)))
        return None

    def appended_since(self, previous: "Snapshot", name: str) -> DataFrame:
        """Return the rows appended to a table after the ``previous`` snapshot, without scanning older folders."""
        old_folders = set(previous.files[name].folders) if name in previous else set()
        files = self.files[name]
        return self.store.read_folders(
            files.schema,
            [folder for folder in files.folders if folder not in old_folders],
        )


class Draft(Snapshot):
    """The next, uncommitted version. Its writes are visible only to itself until ``publish``.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version + 1, dict(base.files), {})
        self.base = base

    def create(self, *tables: Table) -> None:
        """Create empty tables, skipping any that already exist."""
        self.reset(*(table for table in tables if table.name not in self))

    def reset(self, *tables: Table) -> None:
        """Create or replace the tables as empty tables with their declared schemas."""
        for table in tables:
            self.files[table.name] = TableFiles(
                table.schema, list(table.key), table.kept_columns
            )

    def adopt(self, table: Table, path: str) -> None:
        """Register existing Parquet files as the table's content without copying them. They must remain in place."""
        self.reset(table)
        self._amend(
            table.name, folders=[filesystem.qualify_path(self.store.spark, path)]
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self.attach_rows(
            table,
            self.store.write_folder(table.name, merge.conform_to_schema(df, table)),
        )

    def append_split(
        self,
        df: DataFrame,
        condition: Column,
        accepted_table: Table,
        rejected_table: Table,
    ) -> None:
        """Append each row to one of two tables by ``condition`` in one pass. ``df`` must have the columns of both."""
        self.create(accepted_table, rejected_table)
        labeled_df = df.withColumn(
            "part", F.when(condition, "accepted").otherwise("rejected")
        )
        output_df = rebind_with_settings(labeled_df, _CONCURRENT_WRITER_SETTINGS)
        for outcome, folder in self.store.write_split(
            accepted_table.name, output_df, F.col("part")
        ).items():
            self.attach_rows(
                accepted_table if outcome == "accepted" else rejected_table, folder
            )

    def replace(self, table: Table, df: DataFrame) -> None:
        self.reset(table)
        self.append(table, df)

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Insert or update rows, writing only those in ``df``. It must have one row per key."""
        changes = merge.conform_to_schema(df, table).withColumn(
            CHANGE_ORDER, F.lit(self.version)
        )
        self.attach_changes(table, self.store.write_folder(table.name, changes))

    def attach_rows(self, table: Table, folder: str) -> None:
        """Register an existing folder as appended rows."""
        self.create(table)
        self._amend(table.name, folders=[*self.files[table.name].folders, folder])

    def attach_changes(self, table: Table, folder: str) -> None:
        """Register an existing folder as upserts. Its ``CHANGE_ORDER`` column must hold this draft's version."""
        self.create(table)
        self._amend(table.name, changes=[*self.files[table.name].changes, folder])

    def detach_rows(self, table: Table, folders: Sequence[str]) -> None:
        """Remove appended folders from a table. The files are retained for readers of earlier versions."""
        self._amend(
            table.name,
            folders=[
                folder
                for folder in self.files[table.name].folders
                if folder not in folders
            ],
        )

    def mark(self, name: str, **marks) -> None:
        self._amend(name, marks=self.files[name].marks | marks)

    def with_new_keys(self, table: Table, df: DataFrame) -> DataFrame:
        """Assign surrogate keys above the table's current maximum. A high-water mark avoids rescanning folders."""
        files = self.files[table.name]
        key = table.generated_key
        max_key, last_scanned = files.marks.get("highest_key", (0, None))
        unscanned = list(
            takewhile(lambda folder: folder != last_scanned, reversed(files.folders))
        )
        if unscanned:
            max_key = max(
                max_key,
                self.store.read_folders(files.schema, unscanned)
                .agg(F.max(key))
                .first()[0]
                or 0,
            )
            self.mark(table.name, highest_key=[max_key, unscanned[0]])
        return merge.with_surrogate_key(
            df.select(*filter(table.columns.__contains__, df.columns)), key, max_key
        )

    def compact(self, name: str) -> None:
        """Rewrite a table as one plain Parquet folder with all its changes applied."""
        self._amend(
            name, folders=[self.store.write_folder(name, self[name])], changes=[]
        )

    def save_progress(self, job: str, *names: str) -> None:
        """Record that ``job`` has finished writing these tables, so that a restart can skip them."""
        text = json.dumps({name: asdict(self.files[name]) for name in names})
        filesystem.create_text(
            self.store.spark, self._progress_folder(job), f"{names[0]}.json", text
        )

    def restore_progress(self, job: str) -> set[str]:
        """Restore the tables completed by an unpublished attempt at this version, and return their names."""
        spark = self.store.spark
        folder = self._progress_folder(job)
        completed = {}
        for file_name in filesystem.list_names(spark, folder):
            completed |= json.loads(
                filesystem.read_text(spark, f"{folder}/{file_name}")
            )
        self.files.update(
            {name: TableFiles(**entry) for name, entry in completed.items()}
        )
        if completed:
            logger.info(
                "resuming %s with %s already written", job, ", ".join(completed)
            )
        return set(completed)

    def publish(self, **note) -> Snapshot:
        """Commit all writes atomically. Raises ``FileExistsError`` if another job published this version first."""
        self.note.update(note)
        manifest = {
            "note": self.note,
            "tables": {name: asdict(files) for name, files in self.files.items()},
        }
        store = self.store
        filesystem.create_text(
            store.spark,
            store.log,
            f"{self.version:012d}.json",
            json.dumps(manifest, indent=1),
        )
        logger.info(
            "published version %d of %s: %s", self.version, store.root, self.note
        )
        return Snapshot(store, self.version, dict(self.files), self.note)

    def _amend(self, name: str, **updates) -> None:
        self.files[name] = replace(self.files[name], **updates)

    def _progress_folder(self, job: str) -> str:
        return f"{self.store.root}/_progress/{self.version:012d}-{job}"


class TableStore:
    """A folder of tables that are versioned and published together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/_versions"

    def latest(self) -> Snapshot:
        return next(self.history(), Snapshot(self, 0, {}, {}))

    def history(self, before: int | None = None) -> Iterator[Snapshot]:
        """Yield published snapshots, newest first, optionally limited to versions below ``before``."""
        for name in reversed(filesystem.list_names(self.spark, self.log)):
            version = int(name.removesuffix(".json"))
            if before is not None and version >= before:
                continue
            manifest = json.loads(
                filesystem.read_text(self.spark, f"{self.log}/{name}")
            )
            files = {
                table: TableFiles(**entry)
                for table, entry in manifest["tables"].items()
            }
            yield Snapshot(self, version, files, manifest["note"])

    def since_reset(self) -> Iterator[Snapshot]:
        """Return the snapshots after the last reset, newest first. A reset invalidates earlier commit metadata."""
        return takewhile(
            lambda snapshot: snapshot.note.get("job") != "reset", self.history()
        )

    def draft(self) -> Draft:
        return Draft(self.latest())

    def write_folder(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> str:
        """Write ``df`` to a new folder and return its store-relative path. It is not attached to a table yet."""
        folder = f"{name}/{uuid.uuid4().hex}"
        df.write.parquet(
            self.path(folder), partitionBy=partition_by, compression="zstd"
        )
        logger.info("wrote %s", self.path(folder))
        return folder

    def write_split(
        self, name: str, df: DataFrame, partition_expr: Column
    ) -> dict[str, str]:
        """Write ``df`` partitioned by ``partition_expr`` and return the folders keyed by partition value string."""
        folder = self.write_folder(name, df.withColumn("part", partition_expr), "part")
        partitions = filesystem.list_names(self.spark, self.path(folder))
        return {
            partition.removeprefix("part="): f"{folder}/{partition}"
            for partition in partitions
        }

    def read_folders(self, schema: str, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *map(self.path, folders), recursiveFileLookup=True
        )

    def path(self, folder: str) -> str:
        """Resolve a folder against the store root. External paths registered by ``adopt`` are already qualified."""
        return folder if ":/" in folder else f"{self.root}/{folder}"


def read_prefiltered(
    tables: Tables, name: str, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Read the rows of a table that match ``lookup_df`` on ``join_keys``, using a Bloom filter.

    The result may include false positives. All other rows are dropped before any shuffle.
    """
    if not isinstance(tables, Snapshot) or not tables.files[name].changes:
        return apply_bloom_filter(tables[name], lookup_df, join_keys)
    primary_key = tables.files[name].key
    if not set(join_keys) <= set(primary_key):
        # An update can make a row stop matching, so filter by primary key to include all its versions in the merge.
        lookup_df, join_keys = (
            apply_bloom_filter(tables.all_writes(name), lookup_df, join_keys),
            primary_key,
        )
    return tables.merged(name, lambda df: apply_bloom_filter(df, lookup_df, join_keys))


def create_scratch_store(spark: SparkSession, label: str) -> TableStore:
    """Create an empty store in a scratch folder, which is deleted by the time the application exits."""
    return TableStore(spark, create_scratch_folder(spark, label))

"""Versioned Parquet tables with atomic multi-table commits.

Each load writes to new subfolders, then commits a small version file listing the subfolders that
make up each table. Readers use the latest version file, so they never see new dimensions alongside
stale facts, and a failed load leaves every table unchanged.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from threading import Lock, Timer

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillstar.schema import STAR_KEYS
from tillstar.session import get_large_table_codec, run_concurrently
from tillstar.sources.folders import Folder
from tillstar.sources.scratch import new_scratch_path
from tillstar.star import Star

VERSIONS_FOLDER = "_versions"
LOAD_MODES = ("replace", "append", "fail")

_PUBLISH_LOCK = Lock()


class TableExistsError(RuntimeError):
    """Raised when a load in ``fail`` mode targets an existing table."""


class ConcurrentLoadError(RuntimeError):
    """Raised when a concurrent load commits first. No changes were published, so the load is safe to retry."""


@dataclass(frozen=True)
class StoredTable:
    """A table's metadata in a version file. Replacing the table resets all fields."""

    schema: str
    # The label of the load that created the table or last replaced it.
    origin: str | None = None
    folders: list[str] = field(default_factory=list)
    # The last batch ID ingested from each feed.
    batches: dict[str, int] = field(default_factory=dict)
    # High-water mark of a star schema table's surrogate key, so new keys can be assigned without a scan.
    highest_key: int | None = None


@dataclass(frozen=True)
class Version:
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)

    def folders(self) -> set[str]:
        return {folder for table in self.tables.values() for folder in table.folders}


class Warehouse:
    """The versioned tables stored at ``location``.

    Files from a failed load are deleted immediately. Replaced files are retained for ``grace_seconds``,
    which should cover the slowest query that may still be reading them. An application deletes only
    the files it wrote; ``superseded_paths`` lists those left behind by earlier applications.
    """

    def __init__(self, spark: SparkSession, location: str, grace_seconds: float = 0):
        self.spark = spark
        self.folder = Folder(spark, location)
        self.grace_seconds = grace_seconds
        self._versions = Folder(spark, self.folder.path(VERSIONS_FOLDER))
        self._newest_seen: int | None = None

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty temporary warehouse in scratch storage, for dry runs."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def version(self) -> Version:
        """Return the latest published version, or an empty version 0 if there is none."""
        if self._newest_seen is None:
            self._newest_seen = max(
                (int(name.removesuffix(".json")) for name in self._versions.names()),
                default=0,
            )
        version_no = self._newest_seen
        while self._versions.holds(_version_file_name(version_no + 1)):
            version_no += 1
        self._newest_seen = version_no
        if not version_no:
            return Version()
        manifest = json.loads(self._versions.read_text(_version_file_name(version_no)))
        return Version(
            version_no,
            {name: StoredTable(**table) for name, table in manifest["tables"].items()},
        )

    def table(self, name: str, version: Version | None = None) -> DataFrame:
        """Return a snapshot of the table at ``version`` (default: latest). Later loads do not change it."""
        tables = (version or self.version()).tables
        if name not in tables:
            raise LookupError(f"There is no table {name} in {self.folder.location}")
        return self.spark.read.schema(tables[name].schema).parquet(
            *map(self.folder.path, tables[name].folders)
        )

    def star(self, version: Version | None = None) -> Star:
        """Return the five star schema tables, all from the same version."""
        version = version or self.version()
        return Star(**{name: self.table(name, version) for name in STAR_KEYS})

    def appended_since(self, base_version: Version, name: str) -> DataFrame:
        """Return the rows appended to a table after ``base_version``, without reading older files."""
        table = self.version().tables[name]
        new_folders = sorted(set(table.folders) - base_version.folders())
        return self.table(
            name, Version(tables={name: replace(table, folders=new_folders)})
        )

    def paths(self, name: str) -> list[str]:
        """Return the table's current data paths, for tools that read the files directly."""
        return [
            self.folder.path(folder) for folder in self.version().tables[name].folders
        ]

    def superseded_paths(self) -> list[str]:
        """List folders the latest version does not reference. Safe to delete once no load or older reader is running."""
        existing_folders = {
            f"tables/{name}"
            for name in Folder(self.spark, self.folder.path("tables")).names()
        }
        return [
            self.folder.path(folder)
            for folder in sorted(existing_folders - self.version().folders())
        ]

    def declare(self, schemas: Mapping[str, str]) -> None:
        """Create an empty table for each entry in ``schemas`` that does not already exist."""
        with self.publishing() as publication:
            for name, schema in schemas.items():
                publication.draft.tables.setdefault(name, StoredTable(schema))

    def load(self, name: str, df: DataFrame, mode: str = "replace") -> int:
        """Write and publish a single table; see ``Publication.load``."""
        with self.publishing() as publication:
            return publication.load(name, df, mode)

    @contextmanager
    def publishing(self, label: str | None = None) -> Iterator["Publication"]:
        """Open a transaction that commits atomically when the block exits, or rolls back if it raises."""
        base_version = self.version()
        publication = Publication(
            self, Version(base_version.number + 1, dict(base_version.tables)), label
        )
        try:
            yield publication
            self._publish(
                base_version, _changed_tables(base_version, publication.draft)
            )
        finally:
            active_folders = self.version().folders()
            self._remove(publication.written - active_folders)
        self._remove(base_version.folders() - active_folders, self.grace_seconds)

    def _publish(self, base_version: Version, changes: dict[str, StoredTable]) -> None:
        """Commit on top of the latest version, which loads of other tables may have advanced past ``base_version``."""
        if not changes:
            return
        with _PUBLISH_LOCK:
            latest_version = self.version()
            if conflicts := sorted(
                _changed_tables(base_version, latest_version).keys() & changes.keys()
            ):
                raise ConcurrentLoadError(
                    f"{', '.join(conflicts)} in {self.folder.location} changed during the load"
                )
            new_version = Version(
                latest_version.number + 1, latest_version.tables | changes
            )
            try:
                self._versions.create_text(
                    _version_file_name(new_version.number),
                    json.dumps(asdict(new_version)),
                )
            except FileExistsError as error:
                raise ConcurrentLoadError(
                    f"Another application published to {self.folder.location} first"
                ) from error

    def _remove(self, folders: Iterable[str], delay_seconds: float = 0) -> None:
        if folders and delay_seconds:
            timer = Timer(delay_seconds, self._remove, [folders])
            timer.daemon = True
            timer.start()
        else:
            for folder in folders:
                self.folder.remove_own(folder)


@dataclass(frozen=True)
class Publication:
    """An open transaction that stages the next version of a warehouse."""

    warehouse: Warehouse
    draft: Version
    label: str | None
    written: set[str] = field(default_factory=set)

    def claim(self, name: str, feed_id: str, batch_id: int = 0) -> bool:
        """Mark a feed's batch as ingested into the table in this version. Returns False if it was already ingested."""
        table = self.draft.tables[name]
        if table.batches.get(feed_id, -1) >= batch_id:
            return False
        self.draft.tables[name] = replace(
            table, batches={**table.batches, feed_id: batch_id}
        )
        return True

    def highest_keys(self) -> dict[str, int]:
        """Return the surrogate key high-water mark of each star schema table, or 0 if it has none."""
        return {name: self.draft.tables[name].highest_key or 0 for name in STAR_KEYS}

    def table(self, name: str) -> DataFrame:
        return self.warehouse.table(name, self.draft)

    def star(self) -> Star:
        return self.warehouse.star(self.draft)

    def load(self, name: str, df: DataFrame, mode: str = "replace") -> int:
        """Write ``df`` to the table and return the number of rows written.

        A missing table is created in every mode. If it exists, ``replace`` overwrites its schema and
        data, ``append`` adds rows without merging, and ``fail`` raises ``TableExistsError``.
        """
        if mode not in LOAD_MODES:
            raise ValueError(f"mode must be one of {', '.join(LOAD_MODES)}, not {mode}")
        if name not in self.draft.tables or mode == "replace":
            return self._add_folder(
                name, StoredTable(get_schema_ddl(df), self.label), df
            )
        if mode == "fail":
            raise TableExistsError(
                f"Table {name} already exists in {self.warehouse.folder.location}"
            )
        return self._add_folder(name, self.draft.tables[name], self._conform(name, df))

    def load_all(
        self, tables: Mapping[str, DataFrame], mode: str = "replace"
    ) -> dict[str, int]:
        """Write several tables concurrently and return the number of rows written to each."""
        row_counts = run_concurrently(
            self.warehouse.spark,
            lambda name: self.load(name, tables[name], mode),
            tables,
        )
        return dict(zip(tables, row_counts))

    def rewrite(self, name: str, df: DataFrame) -> int:
        """Overwrite the table's data with a single folder, preserving its ingested batch IDs and highest key."""
        return self._add_folder(
            name, replace(self.draft.tables[name], folders=[]), self._conform(name, df)
        )

    def upsert(self, name: str, updates_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``updates_df``, replacing all existing rows with matching ``keys``. The updates are read twice."""
        updated_keys_df = updates_df.select(F.struct(*keys).alias("_changed"))
        unchanged_df = self.table(name).join(
            updated_keys_df, F.struct(*keys) == F.col("_changed"), "left_anti"
        )
        self.rewrite(name, unchanged_df.unionByName(updates_df))

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        schema = self.draft.tables[name].schema
        expected_dtypes = {
            column.name: column.dataType.simpleString()
            for column in StructType.fromDDL(schema)
        }
        if dict(df.dtypes) != expected_dtypes:
            raise ValueError(
                f"Table {name} holds ({schema}), not ({get_schema_ddl(df)})"
            )
        return df.select(*expected_dtypes)

    def _add_folder(self, name: str, table: StoredTable, df: DataFrame) -> int:
        folder = self.warehouse.folder.new_name(f"tables/{name}")
        self.written.add(folder)
        surrogate_key = (
            F.col(STAR_KEYS[name]) if STAR_KEYS.get(name) in df.columns else F.lit(None)
        )
        highest_key = F.greatest(
            F.max(surrogate_key.cast("bigint")), F.lit(table.highest_key)
        )
        observation = Observation()
        observed_df = df.observe(
            observation, F.count("*").alias("rows"), highest_key.alias("highest_key")
        )
        observed_df.write.parquet(
            self.warehouse.folder.path(folder),
            compression=get_large_table_codec(df.sparkSession),
        )
        if row_count := observation.get["rows"]:
            table = replace(
                table,
                folders=[*table.folders, folder],
                highest_key=observation.get["highest_key"],
            )
        self.draft.tables[name] = table
        return row_count


def get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in df.dtypes)


def _version_file_name(version_no: int) -> str:
    return f"{version_no:012d}.json"


def _changed_tables(before: Version, after: Version) -> dict[str, StoredTable]:
    return {
        name: table
        for name, table in after.tables.items()
        if before.tables.get(name) != table
    }

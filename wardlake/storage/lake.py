"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes readers to an empty or partially written table, and loses the old rows if
the job fails. Instead, each write goes to a new folder and is committed by a small version file listing the
table's folders. Changes are invisible until that file exists, and data is never deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import StructField, StructType

from wardlake.operators.shaping import empty_dataframe
from wardlake.storage import catalog
from wardlake.storage.files import NO_SUCCESS_MARKER_OPTIONS, Folder
from wardlake.storage.scratch import new_scratch_path, register_cleanup

# Lake folders that hold run state and streaming checkpoints rather than tables.
RUNS, CHECKPOINTS = "runs", "checkpoints"

_PARTITION_COLUMN = "lake_part"
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 16
_CODEC_SETTING = "spark.sql.parquet.compression.codec"


class Lake:
    """A collection of tables under one root folder, named ``layer.table``.

    Each table is also registered in the Spark catalog as ``<catalog_prefix><layer>.<table>``.

    Enables concurrent output file writers unless the session already configures them; otherwise tasks would sort
    their rows by partition and spill. The setting is never restored, since that could break a write in progress.
    """

    def __init__(self, spark: SparkSession, root: str, catalog_prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).path
        self.catalog_prefix = catalog_prefix
        if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake on shared storage, with a unique catalog prefix to avoid name collisions."""
        lake = cls(
            spark,
            new_scratch_path(spark, "lake"),
            catalog_prefix=f"scratch_{uuid4().hex[:12]}_",
        )
        register_cleanup(lambda: catalog.drop_schemas(spark, lake.catalog_prefix))
        return lake

    def table(self, name: str) -> Table:
        """Return a table at its latest published version. The table may not exist yet."""
        return Table(self, name)

    def read(self, name: str) -> DataFrame:
        """Read the published rows of a table."""
        return self.table(name).read()

    def tables(self) -> list[Table]:
        """Return all published tables, sorted by name."""
        layers = [
            layer
            for layer in Folder(self.spark, self.root).names()
            if layer not in (RUNS, CHECKPOINTS)
        ]
        names = [
            f"{layer}.{name}"
            for layer in layers
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        ]
        return [table for table in map(self.table, names) if table.exists]

    def register_tables(self) -> None:
        """Register all tables in the Spark catalog, for example in a new session without a metastore."""
        for table in self.tables():
            table.register()


Source = str | Lake
"""What a job reads: the folder of raw input tables, or a lake that they were loaded into."""


@dataclass(frozen=True)
class StagedWrite:
    """Data that is written but not yet published, along with the published parts it will replace."""

    schema: StructType
    parts: dict[str, str]
    replacing: tuple[str, ...] = ()


class Table:
    """A table partitioned into named parts of one folder each, such as a load, a micro-batch or the current rows.

    ``notes`` holds JSON metadata published atomically with the data, such as the loads already applied.
    A table expects one writer at a time; publishing fails if another writer has published in the meantime.
    """

    def __init__(self, lake: Lake, name: str):
        self.lake, self.name = lake, name
        self.path = f"{lake.root}/{name.replace('.', '/')}"
        self._versions = Folder(lake.spark, f"{self.path}/versions")
        latest_file = max(self._versions.names(), default=None)
        state = json.loads(self._versions.read(latest_file)) if latest_file else {}
        self.version: int = state.get("version", 0)
        self.schema = StructType.fromJson(state["schema"]) if state else StructType()
        self.parts: dict[str, str] = state.get("parts", {})
        self.notes: dict = state.get("notes", {})
        # IDs of writes for which only some parts are still active.
        self._thinned: set[str] = set(
            state.get("thinned", map(_get_write_id, self.parts.values()))
        )

    @property
    def exists(self) -> bool:
        return self.version > 0

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read a snapshot of the published rows, optionally limited to ``parts``. Later writes do not affect it."""
        if not self.exists:
            raise LookupError(
                f"{self.name} has not been written under {self.lake.root}"
            )
        selected_parts = self.parts if parts is None else parts
        return self._scan(
            self.schema,
            [self.parts[part] for part in selected_parts if part in self.parts],
        )

    def located(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Like ``read``, but add a file path column that ``parts_of`` uses to map each row to its part."""
        parts = list(self.parts if parts is None else parts)
        return self.read(parts).withColumn(
            _PARTITION_COLUMN, col("_metadata.file_path") if parts else lit("")
        )

    def parts_of(self, located_df: DataFrame) -> list[str]:
        """Return the parts containing any row of ``located_df``. Only the columns used to filter it are scanned."""
        folder = regexp_extract(_PARTITION_COLUMN, ".*/(data/.+)/", 1)
        matched_folders = {
            path for (path,) in located_df.select(folder).distinct().collect()
        }
        return [
            part for part, folder in self.parts.items() if folder in matched_folders
        ]

    def create(self, schema: StructType) -> None:
        """Publish an empty table with the given schema."""
        self.publish(StagedWrite(schema, {}))

    def replace(self, df: DataFrame, *, widen: bool = False, **notes) -> DataFrame:
        """Overwrite the table with ``df`` and return the stored rows."""
        return self.publish(
            self.stage(df, "all"), drop=self.parts, widen=widen, **notes
        )

    def put(
        self, df: DataFrame, part: str | Column, *, widen: bool = False, **notes
    ) -> DataFrame:
        """Add parts or overwrite those with the same name, so reruns are idempotent. Returns the whole table."""
        return self.publish(self.stage(df, part), widen=widen, **notes)

    def stage(self, df: DataFrame, part: str | Column) -> StagedWrite:
        """Write ``df`` to a new folder as a single part, or as one part per value of a partition expression.

        Every version of a part is retained, so files are compressed with Zstandard unless the session sets a codec.
        """
        options = NO_SUCCESS_MARKER_OPTIONS | {
            "compression": self.lake.spark.conf.get(_CODEC_SETTING, "zstd")
        }
        folder = f"data/{self._next_write()}"
        target = f"{self.path}/{folder}"
        if isinstance(part, str):
            df.write.options(**options).parquet(target)
            return StagedWrite(df.schema, {part: folder})
        df.withColumn(_PARTITION_COLUMN, part).write.options(**options).partitionBy(
            _PARTITION_COLUMN
        ).parquet(target)
        partition_folders = Folder(self.lake.spark, target).names()
        return StagedWrite(
            df.schema,
            {name.partition("=")[2]: f"{folder}/{name}" for name in partition_folders},
        )

    def stage_changes(
        self, df: DataFrame, part: Column, replacing: Iterable[str] = ()
    ) -> StagedWrite:
        """Stage ``df`` to replace the given parts. New part names get a version suffix so no others are overwritten."""
        staged = self.stage(df, part)
        parts = {
            f"{name}-{self.version}": folder for name, folder in staged.parts.items()
        }
        return StagedWrite(staged.schema, parts, tuple(replacing))

    def preview(self, staged: StagedWrite) -> DataFrame:
        """Read the table with a staged write applied, so that it can be validated before publishing."""
        retained_parts = {
            part: folder
            for part, folder in self.parts.items()
            if part not in staged.replacing
        }
        return self._scan(staged.schema, (retained_parts | staged.parts).values())

    def publish(
        self,
        staged: StagedWrite,
        *,
        drop: Iterable[str] = (),
        widen: bool = False,
        **notes,
    ) -> DataFrame:
        """Atomically remove the parts in ``drop``, commit the staged parts and update the notes.

        With ``widen``, the schemas are merged and columns missing from a part are read as null. Without
        it, the schema may only change when no existing part is retained.
        """
        removed_parts = {*drop, *staged.replacing, *staged.parts}
        retained_parts = {
            part: folder
            for part, folder in self.parts.items()
            if part not in removed_parts
        }
        schema = StructType(
            [StructField(field.name, field.dataType) for field in staged.schema]
        )
        if widen:
            schema = _merge_schemas(self.schema, schema)
        elif retained_parts and schema != self.schema:
            raise ValueError(
                f"{self.name} holds {self.schema.simpleString()}, not {schema.simpleString()}"
            )

        version = self.version + 1
        parts = retained_parts | staged.parts
        notes = self.notes | notes
        partial_ids = self._thinned | {
            _get_write_id(self.parts[part])
            for part in removed_parts & self.parts.keys()
        }
        partial_ids &= set(map(_get_write_id, retained_parts.values()))
        state = {
            "version": version,
            "schema": schema.jsonValue(),
            "parts": parts,
            "notes": notes,
        }
        self._versions.create(
            f"{version:010d}.json", json.dumps(state | {"thinned": sorted(partial_ids)})
        )
        self.version, self.schema, self.parts, self.notes, self._thinned = (
            version,
            schema,
            parts,
            notes,
            partial_ids,
        )
        self.register()
        return self.read()

    def register(self) -> None:
        """Register the published version in the Spark catalog."""
        layer, short_name = self.name.split(".")
        namespace = self.lake.catalog_prefix + layer
        folder_glob = catalog.build_folder_glob(
            map(self._pattern_of, self.parts.values())
        )
        pattern = f"data/{folder_glob}" if self.parts else "empty"
        catalog.create_schema(
            self.lake.spark, namespace, layer, f"{self.lake.root}/{layer}"
        )
        catalog.register(
            self.lake.spark,
            namespace,
            short_name,
            self.schema,
            f"{self.path}/{pattern}",
        )

    def unused_folders(self) -> list[str]:
        """List the data folders not referenced by the published version: replaced data and abandoned writes.

        They can be deleted once no job is writing the table and no query is reading an older version.
        """
        active_write_ids = set(map(_get_write_id, self.parts.values()))
        data_folder = Folder(self.lake.spark, f"{self.path}/data")
        return [
            f"{data_folder.path}/{name}"
            for name in data_folder.names()
            if name not in active_write_ids
        ]

    def _next_write(self) -> str:
        """Reserve the next write ID, so that no two writes share a data folder even if one never finishes."""
        reservations = Folder(self.lake.spark, f"{self.path}/writes")
        write_id = f"{int(max(reservations.names(), default=0)) + 1:08d}"
        reservations.create(write_id, "")
        return write_id

    def _pattern_of(self, folder: str) -> tuple[str, str]:
        """Return a part's write ID and subfolder glob, using a wildcard if all parts of that write are still active."""
        write_id = _get_write_id(folder)
        name = folder.partition("=")[2]
        return write_id, name and f"/*={name if write_id in self._thinned else '*'}"

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in folders]
        return (
            self.lake.spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(self.lake.spark, schema)
        )


def _get_write_id(folder: str) -> str:
    return folder.split("/")[1]


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    fields = {field.name.lower(): field for field in existing}
    for field in incoming:
        existing_field = fields.setdefault(field.name.lower(), field)
        if existing_field != field:
            raise ValueError(
                f"column {field.simpleString()} clashes with the stored {existing_field.simpleString()}"
            )
    return StructType(list(fields.values()))

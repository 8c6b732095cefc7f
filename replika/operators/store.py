"""A folder of replica tables, each kept as numbered Parquet snapshots.

Plain Parquet has no MERGE and overwriting a path that the same plan reads destroys it, so every
load writes a complete new snapshot ``<table>/v<n>`` next to the old ones. Once all of a
snapshot's files are in place the store adds a ``_COMMITTED`` marker, and readers take the
newest snapshot that has it: a reader sees either the old or the new table, never a partial
one, and a failed write leaves the old snapshot current. The marker is written by the store
itself after the write or rename returns, so this also holds on object stores, where a folder
rename copies file by file. One writer per table is assumed.

Staged batches live in ``_staging``; a store removes only staging folders it created itself.
Superseded snapshots stay until ``remove_superseded`` is called, because a reader may still use them;
it deletes by age, and only what the same store published.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from replika.sources import fs

_VERSION = re.compile(r"^v(\d{10})$")
COMMITTED = "_COMMITTED"

# Returned by ``recorded_watermark`` when a snapshot carries no watermark.
UNKNOWN = object()


@dataclass(frozen=True)
class StagedBatch:
    """A batch written once to staging."""

    frame: DataFrame
    rows: int
    size_bytes: int
    path: str
    max_value: object = None


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._own_staging: set[str] = set()
        self._own_snapshots: dict[str, list[tuple[str, float]]] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        found = []
        for entry in fs.list_dirs(self.spark, self.table_dir(name)):
            m = _VERSION.match(entry)
            if m:
                found.append(int(m.group(1)))
        return sorted(found)

    def current_path(self, name: str) -> str | None:
        """Path of the newest committed snapshot, or ``None`` when there is none."""
        for v in reversed(self._versions(name)):
            path = f"{self.table_dir(name)}/v{v:010d}"
            if fs.exists(self.spark, f"{path}/{COMMITTED}"):
                return path
        return None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The newest committed snapshot of ``name``, or ``None`` when there is none.

        The schema recorded in the commit marker is given to the reader, so opening a snapshot
        does not start a job to read Parquet footers.
        """
        path = self.current_path(name)
        if path is None:
            return None
        schema = self._meta(path).get("schema")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(T.StructType.fromJson(schema))
        return reader.parquet(path)

    def _meta(self, path: str) -> dict:
        text = fs.read_text(self.spark, f"{path}/{COMMITTED}") or ""
        return json.loads(text) if text.strip() else {}

    def _commit(self, path: str, watermark, schema: T.StructType | None) -> None:
        meta = {}
        if watermark is not UNKNOWN:
            meta["watermark"] = None if watermark is None else watermark.isoformat()
        if schema is not None:
            meta["schema"] = schema.jsonValue()
        fs.write_text(self.spark, f"{path}/{COMMITTED}", json.dumps(meta))

    def recorded_watermark(self, name: str):
        """Watermark stored with the current snapshot, ``None`` when it holds no change time,
        or :data:`UNKNOWN` when the snapshot was published without one."""
        path = self.current_path(name)
        if path is None:
            return UNKNOWN
        meta = self._meta(path)
        if "watermark" not in meta:
            return UNKNOWN
        value = meta["watermark"]
        return None if value is None else dt.datetime.fromisoformat(value)

    def publish(self, name: str, df: DataFrame, *, watermark=UNKNOWN) -> str:
        """Write ``df`` as the next snapshot of ``name`` and return its path.

        ``watermark``, the greatest change time the snapshot holds, is kept in its commit
        marker with the schema, so the next incremental run need not scan the replica to find
        it.
        """
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.table_dir(name)}/v{nxt:010d}"
        df.write.mode("errorifexists").parquet(path)
        self._commit(path, watermark, df.schema)
        self._published(name, path)
        return path

    def _published(self, name: str, path: str) -> None:
        self._own_snapshots.setdefault(name, []).append((path, time.time()))

    def remove_superseded(self, name: str, older_than: dt.timedelta) -> None:
        """Delete snapshots of ``name`` that this store published longer ago than ``older_than``.

        The current snapshot and those of other stores always stay. Choose an age beyond the
        longest read of the table.
        """
        own = self._own_snapshots.get(name, [])
        for old, at in own[:-1]:
            if time.time() - at > older_than.total_seconds():
                # The marker goes first, so a partly removed folder never reads as committed.
                fs.delete(self.spark, f"{old}/{COMMITTED}")
                fs.delete(self.spark, old)
                own.remove((old, at))

    def stage(self, name: str, df: DataFrame, *, max_of: str | None = None) -> StagedBatch:
        """Write a batch once to staging and read it back.

        Staging evaluates the source exactly once, so the empty check, the row count and the
        load all see the same rows, and it cuts the lineage of long extract plans. The row
        count (and the greatest value of column ``max_of``) come from observed metrics of the
        same write, not from a second pass.
        """
        path = f"{self.root}/_staging/{name}/{uuid.uuid4().hex}"
        obs = Observation(f"stage_{uuid.uuid4().hex[:8]}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if max_of is not None:
            metrics.append(F.max(F.col(f"`{max_of}`")).alias("max_value"))
        df.observe(obs, *metrics).write.parquet(path)
        self._own_staging.add(path)
        observed = obs.get
        size = fs.size_bytes(self.spark, path)
        return StagedBatch(
            self.spark.read.schema(df.schema).parquet(path),
            int(observed["rows"]),
            size,
            path,
            observed.get("max_value"),
        )

    def publish_staged(
        self,
        name: str,
        staged_path: str,
        *,
        watermark=UNKNOWN,
        schema: T.StructType | None = None,
    ) -> str:
        """Make a committed staging folder the next snapshot of ``name`` by renaming it.

        Used when the staged batch is already the final table (replace loads), so the data is
        written once. ``schema`` is the staged batch's schema, recorded for readers. The staged
        DataFrame must not be used afterwards.
        """
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.table_dir(name)}/v{nxt:010d}"
        fs.mkdirs(self.spark, self.table_dir(name))
        if not fs.rename(self.spark, staged_path, path):
            raise OSError(f"could not publish {staged_path} as {path}")
        self._own_staging.discard(staged_path)
        self._commit(path, watermark, schema)
        self._published(name, path)
        return path

    def drop_staged(self, batch: StagedBatch) -> None:
        """Remove one batch from staging, unless it was published."""
        if batch.path in self._own_staging:
            fs.delete(self.spark, batch.path)
            self._own_staging.discard(batch.path)

    def drop_staging(self) -> None:
        """Remove the staging folders this store created."""
        for path in sorted(self._own_staging):
            fs.delete(self.spark, path)
        self._own_staging.clear()

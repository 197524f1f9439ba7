"""Versioned folders with a manifest that names the latest version.

A store is a folder ``root`` holding numbered version folders (``v000001-<suffix>``,
``v000002-<suffix>``) and a small Parquet manifest table ``_manifest``. Publishing writes the new version
completely first and appends its manifest row last, so a reader that follows the
manifest never sees a half-written version, and a failed write leaves the previous
latest version in place. Old versions are kept. Everything goes through Spark's
file-system layer, so the root may be any shared file system the cluster can reach.
Version numbers increase by one; a single writer per store is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

MANIFEST_SCHEMA = "version int, path string, high_water bigint, batch_id bigint, created_at timestamp, info string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked of the file system that holds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place))


class VersionedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest_or_none(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def manifest(self) -> DataFrame:
        """All published versions, one row each."""
        found = self._manifest_or_none()
        return found if found is not None else self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def latest(self) -> dict | None:
        """The manifest row of the latest version, or None when nothing is published."""
        found = self._manifest_or_none()
        if found is None:
            return None
        rows = found.orderBy("version", ascending=False).limit(1).collect()
        if not rows:
            return None
        out = rows[0].asDict()
        out["info"] = json.loads(out["info"]) if out["info"] else {}
        return out

    def _append_manifest(self, version: int, path: str, high_water: int | None, batch_id: int | None,
                         info: dict | None) -> None:
        row = (version, path, high_water, batch_id, datetime.now(timezone.utc), json.dumps(info or {}))
        self.spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.manifest_path
        )

    def publish_with(self, write: Callable[[str], None], high_water: int | None = None,
                     batch_id: int | None = None, info: dict | Callable[[], dict] | None = None) -> int:
        """Run ``write(path)`` for a new version folder, then record it as latest.

        Each attempt writes to a folder with its own suffix, so the leftovers of an
        attempt that failed before its manifest row was written never block a retry.
        ``info`` may be a function, called after the write, for facts the write measured.
        """
        last = self.latest()
        version = 1 if last is None else last["version"] + 1
        path = f"{self.root}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        write(path)
        self._append_manifest(version, path, high_water, batch_id, info() if callable(info) else info)
        return version

    def publish(self, df: DataFrame, high_water: int | None = None, batch_id: int | None = None,
                info: dict | None = None) -> int:
        """Write ``df`` as Parquet in a new version folder, then move the pointer to it."""
        return self.publish_with(lambda p: df.write.mode("errorifexists").parquet(p), high_water, batch_id, info)

    def path_of(self, version: int | None = None) -> str:
        """Folder of ``version``, or of the latest version when it is None."""
        if version is None:
            last = self.latest()
            if last is None:
                raise FileNotFoundError(f"nothing published under {self.root}")
            return last["path"]
        rows = self.manifest().where(f"version = {int(version)}").select("path").collect()
        if not rows:
            raise FileNotFoundError(f"version {version} is not published under {self.root}")
        return rows[0][0]

    def read(self, schema: str | None = None, version: int | None = None) -> DataFrame:
        """Read the version the pointer names (or ``version``)."""
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path_of(version))


def folded_events(store: VersionedStore, column: str = "event_id") -> DataFrame | None:
    """Ids (``column``) of all events that any published version holds; None before the first ones.

    A version that takes in events keeps their ids beside its rows and says so in its manifest row:
    "new" for its own ids, "all" for those of earlier versions too, so that a reader opens few folders.
    """
    paths = []
    for row in store.manifest().orderBy("version", ascending=False).select("path", "info").toLocalIterator():
        kept = json.loads(row["info"] or "{}").get("events")
        if kept:
            paths.append(row["path"] + "_events")
        if kept == "all":
            break
    return store.spark.read.schema(f"{column} bigint").parquet(*paths) if paths else None

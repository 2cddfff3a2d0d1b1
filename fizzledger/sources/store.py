"""Committed versions of written tables: atomic replace and idempotent merges.

Plain Parquet folders cannot be replaced atomically, and Spark's overwrite
mode deletes the old files before the new ones exist.  Here every write goes
to a brand-new version folder, and only after it has fully succeeded is a
one-line record appended to the table's commit log (itself a folder of small
JSON files, each added by a committed Spark job).  Readers look at the commit
log only, so they see either the previous version or the new one, never a
half-written folder.  Old versions are left in place for the operator's own
retention policy; the library never deletes them.

Written tables live under one output root, taken from the session setting
``fizzledger.output.dir`` or, when unset, a ``fizzledger`` folder inside the
cluster's shared ``spark.checkpoint.dir``.  Outputs of different source
folders are kept apart by a short digest of the source path.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

OUTPUT_DIR_SETTING = "fizzledger.output.dir"
CHECKPOINT_SETTING = "spark.checkpoint.dir"

_COMMIT_SCHEMA = StructType(
    [
        StructField("version", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("batch", StringType(), True),
        StructField("committed_at", StringType(), False),
    ]
)


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.conf.get(CHECKPOINT_SETTING, None)
    if not shared:
        raise RuntimeError(
            f"set {OUTPUT_DIR_SETTING} or {CHECKPOINT_SETTING} to a folder every executor can reach"
        )
    return shared.rstrip("/") + "/fizzledger"


def scoped_root(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> str:
    """Output folder for jobs reading ``source_dir``."""
    base = (output_dir or output_root(spark)).rstrip("/")
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{digest}"


def new_version() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


class VersionedTable:
    """A table folder holding version sub-folders and a commit log.

    One job writes a table at a time.  A handle reads the commit log once
    and then keeps its copy up to date with its own commits; a fresh handle
    sees commits made elsewhere.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._known: list[dict] | None = None

    @property
    def _log(self) -> str:
        return f"{self.path}/commits"

    def commits(self) -> list[dict]:
        """Commit records, oldest first.  The log holds one small record per write."""
        if self._known is None:
            try:
                log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log)
                rows = log.orderBy("committed_at", "version").collect()
                self._known = [r.asDict() for r in rows]
            except AnalysisException:
                self._known = []
        return list(self._known)

    def _record(self, version: str, kind: str, batch: str | None) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        record = self.spark.createDataFrame([(version, kind, batch, now)], _COMMIT_SCHEMA)
        record.coalesce(1).write.mode("append").json(self._log)
        if self._known is not None:
            self._known.append({"version": version, "kind": kind, "batch": batch, "committed_at": now})

    def write_version(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        version: str | None = None,
        name: str = "data",
    ) -> str:
        """Write ``df`` into a version folder without committing it yet."""
        version = version or new_version()
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{version}/{name}")
        return version

    def commit(self, version: str, kind: str = "snapshot", batch: str | None = None) -> None:
        self._record(version, kind, batch)

    def replace(self, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write a new full version and make it current in one step."""
        version = self.write_version(df, partition_by)
        self.commit(version, "snapshot")
        return version

    def latest_version(self) -> str | None:
        snapshots = [c for c in self.commits() if c["kind"] == "snapshot"]
        return snapshots[-1]["version"] if snapshots else None

    def read(self, version: str | None = None, name: str = "data") -> DataFrame:
        version = version or self.latest_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.path}")
        return self.spark.read.parquet(f"{self.path}/{version}/{name}")

    def has_batch(self, batch: str) -> bool:
        return any(c["kind"] == "delta" and c["batch"] == batch for c in self.commits())

    def append_batch(self, df: DataFrame, batch: str) -> bool:
        """Commit ``df`` as the delta of ``batch`` unless that batch is already committed."""
        if self.has_batch(batch):
            return False
        version = self.write_version(df)
        self.commit(version, "delta", batch)
        return True

    def read_merged(self, schema: StructType) -> DataFrame:
        """The latest snapshot plus every delta committed after it.

        An empty table before the first commit.  :meth:`compact` folds the
        deltas into a new snapshot so the list of folders stays short.
        """
        commits = self.commits()
        last_snapshot = max((i for i, c in enumerate(commits) if c["kind"] == "snapshot"), default=-1)
        versions = [c["version"] for c in commits[last_snapshot:] if c["kind"] in ("snapshot", "delta")]
        if last_snapshot < 0:
            versions = [c["version"] for c in commits if c["kind"] == "delta"]
        if not versions:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.path}/{v}/data" for v in versions]
        return self.spark.read.schema(schema).parquet(*paths)

    def compact(self, schema: StructType) -> str:
        """Rewrite snapshot plus deltas as one snapshot, committed atomically."""
        return self.replace(self.read_merged(schema))


def reorder(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Put columns back in their published order (partition columns come back last)."""
    return df.select(*[F.col(c) for c in columns])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Used where one expensive frame feeds several branches of a plan, which
    Spark would otherwise recompute per branch.  The checkpoint is reliable
    (it survives lost executors) and goes to the folder the session names in
    ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared:
            raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder every executor can reach")
        context.setCheckpointDir(shared)
    return df.checkpoint(eager=True)

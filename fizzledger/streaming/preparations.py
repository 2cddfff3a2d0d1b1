"""Deduplicated preparations table fed by the arriving preparation files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fizzledger.sources.ingest import PREPARATION_COLUMNS
from fizzledger.sources.schemas import PREPARATIONS
from fizzledger.sources.store import VersionedTable, reorder, scoped_root
from fizzledger.streaming.common import LAYOUT, batch_key, table_stream


def run_preparations_stream(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Add every available preparation file to ``target_dir`` and stop.

    Copies of a pour can arrive any time later, so duplicates are dropped by
    Spark's stateful ``dropDuplicates`` on the id with no watermark: the seen
    ids live in the checkpointed state store, partitioned by id, and each
    batch only looks up its own ids.  (For very large id sets use the RocksDB
    state store provider.)  Each batch's new rows are committed under the
    query's and the batch's id.  A batch replayed after a stop between the two
    commits is read in full, which brings the state store up to date, but not
    written again.
    """
    target = VersionedTable(spark, target_dir)

    def commit(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*PREPARATION_COLUMNS)
        if not target.append_batch(rows, batch_key(spark, epoch_id, target)):
            rows.write.format("noop").mode("overwrite").save()

    stream = table_stream(spark, source_dir, "preparations", max_files_per_trigger).dropDuplicates(["id"])
    query = (
        stream.writeStream.foreachBatch(commit)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_preparations_target(spark: SparkSession, target_dir: str) -> DataFrame:
    return reorder(VersionedTable(spark, target_dir).read_merged(PREPARATIONS), PREPARATION_COLUMNS)


def preparations_stream_ingest(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    root = scoped_root(spark, source_dir, output_dir)
    target_dir = f"{root}/stream/preparations-{LAYOUT}"
    run_preparations_stream(spark, source_dir, target_dir, f"{root}/stream/_checkpoints/preparations-{LAYOUT}")
    return read_preparations_target(spark, target_dir)

"""File streams and the lateness rule for the rows of a file."""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzledger.operators.sequences import running_max
from fizzledger.sources.schemas import SCHEMAS
from fizzledger.sources.store import VersionedTable
from fizzledger.sources.tables import table_path

PLACE_COLUMNS = ["_file", "_row"]
# Layout tag of the streaming jobs' state and checkpoint folders.  A change to
# a job's stateful operators needs a fresh checkpoint, so it gets a new tag.
LAYOUT = "v4"
DEFAULT_LATENESS_DAYS = 35
_ROWS_PER_CHUNK = 1 << 16


def table_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files of table ``name``, each row with its file and its index there.

    A table stored as a single local file is streamed through its folder with
    a file-name filter, since file streams only accept folders.
    """
    schema: StructType = SCHEMAS[name]
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if urlparse(path).scheme in ("", "file") and os.path.isfile(urlparse(path).path):
        stream = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    else:
        stream = reader.parquet(path)
    return stream.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )


def flag_late(batch: DataFrame, ts: str, lateness_days: int) -> DataFrame:
    """Add ``_late``: the row's time is more than ``lateness_days`` before the greatest
    time among earlier rows of its file.

    Each file is judged by itself, so the order in which files arrive does not
    matter; a file stream never splits a file between batches.  The prefix maximum
    is computed in chunks of rows, so a large file is not ordered in a single task.
    """
    chunk = F.floor(F.col("_row") / F.lit(_ROWS_PER_CHUNK))
    with_max = running_max(batch, ["_file"], ["_row"], chunk, F.col(ts), "_prefix_max")
    limit = F.col("_prefix_max") - F.make_dt_interval(days=F.lit(lateness_days))
    return with_max.withColumn("_late", F.coalesce(F.col(ts) < limit, F.lit(False)))


def ntz_literal(value) -> "F.Column":
    """A wall-clock TIMESTAMP_NTZ literal from a Python datetime (or NULL), with no zone shift.

    ``F.lit(datetime)`` would build a zoned TIMESTAMP from the Python
    process's local zone; going through text keeps the wall-clock value.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def batch_key(spark: SparkSession, epoch_id: int, *targets: VersionedTable) -> str:
    """Name of the running query's batch; names of one query sort in epoch order.

    A checkpoint folder numbers its batches from 0, so the name carries the id
    that the folder gives its query.  Fails if a target holds batches of another
    checkpoint: taking up such a target would skip or repeat rows.
    """
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    for target in targets:
        foreign = [c["batch"] for c in target.commits() if c["batch"] and not c["batch"].endswith(f"@{query_id}")]
        if foreign:
            raise RuntimeError(
                f"{target.path} was written through another stream checkpoint (batch {foreign[0]}); "
                "go on with that checkpoint, or give this one an empty target folder"
            )
    return f"{epoch_id:012d}@{query_id}"

"""Incremental loading of monthly files as they land, with Structured Streaming.

A file stream picks up each new file once; the stream's checkpoint records
which files were read, so a restart reads no file twice. Every micro-batch is
merged into the accumulated table with the same insert-only merge as the batch
loads. No watermark and no streaming deduplication are used: late rows are
always accepted, and the merge compares against the whole stored table.

Inside one micro-batch several files may arrive together; the earliest-file
rule keeps, for each key, only the rows of the smallest file name, as loading
the files one by one in name order would. A batch that is replayed after a
failure adds nothing if its load was finished, and is stored whole if it was not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart import schemas
from tripmart.operators.merge import AccumulatedTable
from tripmart.plans.loading import accumulated_trips, stamp
from tripmart.sources.csv import TIME_FORMAT


# Files count as new however old their modification time is; by default a stream skips those a week behind.
ANY_AGE = "36500d"


def file_stream(spark: SparkSession, source_dir: str, service: str, max_files_per_batch: int | None = None,
                pattern: str | None = None, mode: str = "FAILFAST") -> DataFrame:
    """Stream of rows from CSV files landing in ``source_dir``, with ``source_file``.

    ``FAILFAST`` (default) stops the stream on a malformed line, so a bad file
    is fixed and replayed rather than loaded in part; ``PERMISSIVE`` loads
    what parses and leaves the rest null.
    """
    svc = schemas.service(service)
    reader = (spark.readStream.schema(svc.schema).option("header", True)
              .option("timestampNTZFormat", TIME_FORMAT).option("mode", mode)
              .option("maxFileAge", ANY_AGE))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    stream = reader.csv(source_dir)
    return stream.select(*svc.columns, F.col("_metadata.file_name").alias("source_file"))


def merge_batch(table: AccumulatedTable, service: str, kind: str = "binary"):
    """``foreachBatch`` function: merge the batch, reading its files once."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = stamp(batch, service, kind).persist()
        table.merge(rows)
        rows.unpersist()

    return apply


def incremental_file_load(spark: SparkSession, source_dir: str, service: str, table: str, location: str,
                          checkpoint: str, max_files_per_batch: int | None = None, kind: str = "binary",
                          mode: str = "FAILFAST"):
    """Load every file not yet seen, then stop (``availableNow``); returns the finished query.

    Run it on a schedule or after files land; each run resumes from the
    checkpoint.
    """
    target = accumulated_trips(spark, table, location, service, kind)
    query = (file_stream(spark, source_dir, service, max_files_per_batch, mode=mode)
             .writeStream.foreachBatch(merge_batch(target, service, kind))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query

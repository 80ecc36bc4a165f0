"""Stream newly arriving NDJSON uploads through the air quality transform.

Files dropped into a folder are picked up by Spark's file stream source (a
file path it has seen is never processed again).  Each micro-batch numbers
its files' lines, parses them with the fixed measurement schema, runs the
transform with every file as its own set of series, and replaces exactly the
rows of those files in the combined table.  Because the write replaces by
file, a micro-batch replayed after a failure leaves the table unchanged, and
the checkpoint makes a restart resume where the last run stopped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from airshed.operators.transform import aqi_transform
from airshed.session import computed_once
from airshed.sinks.tables import write_by_file
from airshed.sources.ndjson import MEASUREMENT_FIELDS, file_name, number_lines, parse_lines


def arriving_lines(spark: SparkSession, source: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming lines of the files arriving at ``source`` (a folder or glob)."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.load(source)
            .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"),
                    F.col("_metadata.file_block_start").alias("_block")))


@contextmanager
def transformed_files(lines: DataFrame) -> Iterator[DataFrame]:
    """The transform's rows of each file of ``(file_name, line_no, line)`` alone.

    The parsed lines feed both sides of the rolling mean (the per-second
    aggregate and the rows it is joined back to), so they are computed once
    before the write and released after it; a lost block is recomputed from
    the files.
    """
    with computed_once(parse_lines(lines).select("file_name", "line_no", *MEASUREMENT_FIELDS)) as parsed:
        yield aqi_transform(parsed, keys=("file_name", "city", "parameter"))


def process_files(lines: DataFrame, table: str, table_path: str, files: DataFrame | None = None) -> None:
    """Transform each file of ``(file_name, line_no, line)`` alone; replace its rows.

    ``files`` has the ``file_name`` of every file, where that is cheaper to get than from ``lines``.
    """
    with transformed_files(lines) as result:
        write_by_file(result, table, table_path, files=lines if files is None else files)


def ingest_on_arrival(spark: SparkSession, source: str, root: str, table: str,
                      table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start the ingest stream; ``file_name`` is each file's path relative to ``root``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    stream = arriving_lines(spark, source, max_files_per_trigger)

    def batch(df: DataFrame, batch_id: int) -> None:
        raw = df.withColumn("_pos", F.monotonically_increasing_id())
        files = df.select(file_name(F.col("_path"), root).alias("file_name"))
        process_files(number_lines(raw, root), table, table_path, files)

    writer = stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()

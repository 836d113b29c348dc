"""Monthly counts kept up to date as record deliveries arrive.

Delivered files are read as a stream. Each row updates the keyed state of its
(month, category) cell, whatever the month, so a record that arrives years
late still counts; there is no watermark, because no record may be dropped
for being late. State holds one row per cell, which grows with the calendar
and the number of categories, not with the number of records.

Progress and state live in the checkpoint folder, so a stopped job resumes
where it stopped without losing or recounting a row. Every trigger writes the
whole counts table, which is small, under a name of its own, and the current
counts are the last table written to its end. Nothing in the sink is
ever replaced: a trigger that runs again after a failure writes a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendspark.operators.ingest import monthly_counts
from trendspark.sources.records import DELIVERY_SCHEMA
from trendspark.workspace import finished_tables, step_name


def delivery_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered records as a stream of Parquet files with the delivery schema.

    Files may sit in sub-folders of ``source_dir`` (one per delivery, say);
    folder names are not read as columns.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA).option("recursiveFileLookup", True)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def streaming_counts(deliveries: DataFrame) -> DataFrame:
    """Running monthly counts per main category of a delivery stream."""
    return monthly_counts(deliveries)


def start_monthly_counts(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    sink_path: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream; each trigger writes the whole counts table under ``sink_path``.

    With ``available_now`` the query processes what has arrived and stops,
    which is how a weekly scheduled run uses it.
    """
    counts = streaming_counts(delivery_stream(spark, source_dir, files_per_trigger))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{sink_path}/{step_name(batch_id)}")

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_counts(spark: SparkSession, sink_path: str) -> DataFrame:
    """The counts table of the last trigger; earlier tables are not read."""
    return spark.read.parquet(f"{sink_path}/{finished_tables(spark, sink_path)[-1]}")


def run_until_caught_up(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    sink_path: str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every delivery that has arrived, then return the counts table."""
    query = start_monthly_counts(spark, source_dir, checkpoint_dir, sink_path, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_counts(spark, sink_path)

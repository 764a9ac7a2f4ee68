"""Named streaming jobs over a folder of tables.

The topic's messages are read as a file stream of the stored ``txn_messages``
table (``message_stream``); on a cluster the same functions take a Kafka
stream (``topic_stream``). Each job runs to
the end of the available input (``availableNow``) with its checkpoint under
the cluster's checkpoint folder, and returns what its sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.plans.settings import DEFAULTS, JobSettings
from txnrisk.schema import MESSAGE_SCHEMA, STAGED_COLUMNS
from txnrisk.session import workspace
from txnrisk.streaming.ingest import stage_stream
from txnrisk.streaming.monitor import epoch_writer, read_windows, window_counts
from txnrisk.streaming.risk import entity_sums, read_entity_risk


def message_stream(spark: SparkSession, folder: str, name: str = "txn_messages", files_per_batch: int | None = None) -> DataFrame:
    """A stream of the messages stored in ``<folder>/<name>*.parquet``, each a file or a folder of part files.

    Stored files need not be in publish order, and a watermark only moves
    between batches. So all files form one batch unless ``files_per_batch`` is
    set, which is right only for files that arrive in publish order.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def topic_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest", max_offsets: int | None = None) -> DataFrame:
    """A stream of a Kafka topic's messages (the Kafka connector must be on
    the classpath); it has the columns the staging and monitor jobs read."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", brokers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets)
    return reader.load().select("topic", "partition", "offset", "timestamp", "key", "value")


def run_stage_stream(spark: SparkSession, messages: DataFrame, root: str, s: JobSettings = DEFAULTS) -> None:
    """Run the staging stream to the end of its available input. The staged
    rows and the quarantine go to Parquet sinks under ``root``, each with its
    own checkpoint, so a rerun resumes where the last one stopped."""
    staged, quarantine = stage_stream(messages, s.context(), s.watermark_delay)
    q1 = (
        staged.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoints/staged")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{root}/staged")
    )
    q2 = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoints/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(f"{root}/quarantine")
    )
    q1.awaitTermination()
    q2.awaitTermination()


def run_monitor(spark: SparkSession, messages: DataFrame, root: str, s: JobSettings = DEFAULTS, final_only: bool = False, delay: str = "30 days") -> None:
    """Run the quality monitor to the end of its available input.

    By default no message is too late: windows are kept up to date (update mode) under
    ``<root>/windows``; read them with ``read_windows``. With ``final_only``
    each window is written once, when the watermark (the latest publish time
    minus ``delay``) has passed its end (append mode, exactly-once Parquet
    sink): readers then see only final counts, and the newest windows appear
    once later messages move the watermark past them.
    """
    counts = window_counts(messages, s.monitor_window, delay if final_only else None)
    if final_only:
        q = (
            counts.writeStream.format("parquet")
            .option("checkpointLocation", f"{root}/checkpoints/final")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(f"{root}/final")
        )
    else:
        q = (
            counts.writeStream.foreachBatch(epoch_writer(f"{root}/windows"))
            .option("checkpointLocation", f"{root}/checkpoints/windows")
            .outputMode("update")
            .trigger(availableNow=True)
            .start()
        )
    q.awaitTermination()


def stream_ingest(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Stage the whole topic as a stream; returns the staged sink."""
    root = workspace(spark, "stream-ingest")
    run_stage_stream(spark, message_stream(spark, tables_dir), root, s)
    return spark.read.parquet(f"{root}/staged").select(*STAGED_COLUMNS)


def stream_quality_monitor(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Monitor the whole topic as a stream; returns the windows' counts."""
    root = workspace(spark, "stream-monitor")
    run_monitor(spark, message_stream(spark, tables_dir), root, s)
    return read_windows(spark, f"{root}/windows")


def run_entity_risk(spark: SparkSession, messages: DataFrame, root: str, s: JobSettings = DEFAULTS) -> None:
    """Run the risk stream to the end of its available input. Each batch's
    sums go to ``<root>/sums``; read the figures with ``read_entity_risk``."""
    staged, _ = stage_stream(messages, s.context(), s.watermark_delay)
    store = epoch_writer(f"{root}/sums")
    q = (
        staged.writeStream.foreachBatch(lambda batch, epoch_id: store(entity_sums(batch), epoch_id))
        .option("checkpointLocation", f"{root}/checkpoints/sums")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_entity_risk(spark: SparkSession, tables_dir: str, s: JobSettings = DEFAULTS) -> DataFrame:
    """Each entity's risk figures per day of publishing, from the whole topic as a stream."""
    root = workspace(spark, "stream-risk")
    run_entity_risk(spark, message_stream(spark, tables_dir), root, s)
    return read_entity_risk(spark, f"{root}/sums")

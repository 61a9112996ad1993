"""Streaming queries over arriving work-item extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.config import BACKLOG_AS_OF, REPORT_AGENTS
from worklens.operators import history as H
from worklens.operators import prepare as P
from worklens.operators import quality as Q
from worklens.plans.history_merge import add_extracts, stored_extracts
from worklens.schema import WORK_ITEM_SCHEMA


def read_extract_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int = None, schema=WORK_ITEM_SCHEMA) -> DataFrame:
    """Stream the extract files matching ``file_glob`` in ``folder`` and its
    subfolders (declared schema, no inference)."""
    reader = (spark.readStream.schema(schema).format("parquet")
              .option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def run_until_caught_up(writer) -> None:
    """Start a stream writer, process everything available now, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _append_files(stream: DataFrame, sink: str, checkpoint: str):
    return (stream.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint).option("path", sink))


def classified_append(stream: DataFrame, directory: DataFrame, taxonomy: DataFrame,
                      sink: str, checkpoint: str, agents=REPORT_AGENTS):
    """Writer that appends classified work items to the Parquet table ``sink``.

    The directory and the taxonomy are static, broadcast dimensions; the file
    sink's commit log makes every input row appear exactly once.
    """
    classified = P.classify_work_items(stream, directory, taxonomy, agents)
    return _append_files(classified, sink, checkpoint)


def phrase_filter_append(stream: DataFrame, sink: str, checkpoint: str):
    """Writer that appends the rows without lock messages, unchanged."""
    return _append_files(P.exclude_lock_messages(stream), sink, checkpoint)


def deduplicated_append(stream: DataFrame, sink: str, checkpoint: str,
                        identity=("source_file", "source_row")):
    """Writer that appends only the first copy of each physical row.

    The keys seen so far live in the streaming state store (checkpointed), so
    repeats are dropped however far apart they arrive; use the RocksDB state
    store provider when the key set outgrows executor memory.
    """
    return _append_files(stream.dropDuplicates(list(identity)), sink, checkpoint)


def _overwrite_table(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def category_counts_table(stream: DataFrame, directory: DataFrame, taxonomy: DataFrame,
                          table: str, checkpoint: str, agents=REPORT_AGENTS):
    """Writer that keeps ``table`` equal to the running category counts.

    The counts are streaming state (complete mode); every micro-batch replaces
    the table with the full counts, so a replayed batch writes the same table.
    """
    classified = P.classify_work_items(stream, directory, taxonomy, agents)
    counts = Q.category_counts(classified)
    return (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(_overwrite_table(table)))


_PARTIAL_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("id", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])


def hourly_extract_counts(stream: DataFrame, partials: str, checkpoint: str):
    """Writer that lands per-batch partial counts per (hour window, id).

    Each micro-batch writes its own ``batch_id`` partition with dynamic
    overwrite, so a replay replaces exactly what it wrote before; late rows
    simply add partials to old windows.  ``hourly_counts_result`` rolls the
    partials up into rows and distinct ids per window.  Keep one
    checkpoint per partials folder: batch ids start again with a new one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        partial = (batch.groupBy(F.window("extracted_at", "1 hour").start.alias("window_start"),
                                 "id").agg(F.count(F.lit(1)).alias("rows"))
                   .withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        (partial.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(partials))
    return (stream.select("extracted_at", "id").writeStream
            .option("checkpointLocation", checkpoint).foreachBatch(write))


def hourly_counts_result(spark: SparkSession, partials: str) -> DataFrame:
    """Rows and distinct non-null ids per one-hour window from the partials."""
    df = stored_extracts(spark, partials, _PARTIAL_SCHEMA)
    return df.groupBy("window_start").agg(
        F.sum("rows").cast("bigint").alias("rows"),
        F.count_distinct("id").cast("bigint").alias("ids"))


def open_backlog_state(stream: DataFrame, root: str, checkpoint: str):
    """Writer that keeps the states of every work item under ``root``.

    Each micro-batch lands the latest state of its items in a partition of its own,
    which a replay replaces.  ``open_backlog_result`` picks the latest of them with the
    same rule as the batch job, so an older row arriving late never counts.  Keep one
    checkpoint per folder: batch ids start again with a new one.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        latest = H.latest_backlog_states(batch).withColumn("batch", F.lit(batch_id))
        add_extracts(latest, root, "batch")

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)


def open_backlog_result(spark: SparkSession, root: str, as_of: float = BACKLOG_AS_OF) -> DataFrame:
    return H.open_backlog(H.latest_backlog_states(stored_extracts(spark, root, WORK_ITEM_SCHEMA)), as_of)

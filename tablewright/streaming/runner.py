"""Write streams to an output folder, committing one snapshot per micro-batch."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.ordering import top_per_group
from tablewright.session import defaults_within, is_local
from tablewright.sources.outputs import PendingSnapshot, OutputFolder
from tablewright.sources.scratch import scratch_scope

ROWS_PER_SORT = 500_000
# Without a watermark, state grows with the number of keys, so store it on disk, not on the heap.
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a file stream.

    By default the stream processes all available files and returns. With an ``interval`` such as
    ``"1 minute"`` it polls for new files until it is stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def deduplicate_stream(
    rows: DataFrame,
    key: Sequence[str] | None = None,
    n_rows: int | None = None,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Keep the first occurrence of each row, or of each ``key``, however late duplicates arrive.

    In a stream, ``dropDuplicates`` shuffles every duplicate to the task that owns its key.
    Deduplicating each Arrow batch first prevents a heavily repeated row from causing skew.

    A static DataFrame has no state store, so pass previously processed rows as ``seen``. Given
    ``n_rows``, the combined row count, both inputs are sorted by key in tasks of bounded size,
    which uses less memory than a hash table or a join.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_distinct = rows.mapInArrow(deduplicate_batches, rows.schema)
    if n_rows is None and seen is None:
        return locally_distinct.dropDuplicates(key)
    key = key or rows.columns
    flagged = locally_distinct.withColumn("_is_new", F.lit(True))
    if seen is not None:
        flagged = flagged.union(seen.select(*rows.columns, F.lit(False)))
    # Partitioning directly by a floating-point key would cause a second shuffle for the window.
    key_hash = F.hash(*key)
    partitioned = flagged.repartition(math.ceil(n_rows / ROWS_PER_SORT) or 1, key_hash)
    first_per_key = top_per_group(partitioned, [*key, key_hash], ["_is_new"], 1)
    return first_per_key.filter("_is_new").select(*rows.columns)


def run_stream(
    rows: DataFrame,
    output: OutputFolder,
    write_batch: Callable[[DataFrame, PendingSnapshot], None],
    pace: Pace = Pace(),
) -> None:
    """Call ``write_batch`` on each batch's new or updated rows and commit its writes.

    The batch ID is committed with the data, which makes writes idempotent: if Spark stops before
    checkpointing a committed batch, the replay of that batch writes nothing.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= output.notes.get("batch_id", -1):
            # The batch must still be evaluated, or the stream's state would not be saved.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(), output.edition() as snapshot:
            write_batch(batch, snapshot)
            snapshot.note(batch_id=batch_id)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output.root.path}/_stream")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
    )
    with defaults_within(output.spark, _stream_defaults(output.spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    rows: DataFrame,
    output: OutputFolder,
    table_name: str,
    key: Sequence[str],
    pace: Pace = Pace(),
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    order_by: Sequence[str] = (),
    take_in: Callable[
        [DataFrame, PendingSnapshot], DataFrame
    ] = lambda batch, snapshot: batch,
) -> DataFrame:
    """Upsert a stream into a table by ``key``, or append if ``key`` is empty, and return the table.

    ``transform_batch`` applies operations that streaming does not support or cannot run adaptively.
    ``take_in`` runs first, may update other tables in the snapshot, and returns the rows to transform.
    """

    def write_batch(batch: DataFrame, snapshot: PendingSnapshot) -> None:
        snapshot.upsert(
            table_name, transform_batch(take_in(batch, snapshot)), key, order_by
        )

    run_stream(rows, output, write_batch, pace)
    if table_name not in output:
        with output.edition() as snapshot:
            write_batch(output.spark.createDataFrame([], rows.schema), snapshot)
    return output.read(table_name)


def _stream_defaults(spark: SparkSession) -> dict[str, str]:
    settings = dict(_STATE_ON_DISK)
    if is_local(spark):
        # Each partition has its own state store, and adaptive execution cannot coalesce them.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings

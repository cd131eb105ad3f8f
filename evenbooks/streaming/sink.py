"""Read tables as streams and write micro-batches to a store with exactly-once semantics.

Late ledger rows must never be dropped, so a watermark cannot be used to bound Spark's state store.
State is kept in the stored tables instead, and each batch rewrites only the affected partitions.
"""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from evenbooks.errors import ControlError
from evenbooks.schemas import Declaration
from evenbooks.sources.store import Draft, TableStore

Trigger = Mapping[str, bool | str]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} instead to keep running.
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}


def read_stream(
    spark: SparkSession, directory: str, table: Declaration, **options: str
) -> DataFrame:
    """Stream Parquet files from a directory. Options such as `maxBytesPerTrigger` are passed to the source."""
    return spark.readStream.schema(table.schema).options(**options).parquet(directory)


def create_if_missing(store: TableStore, table: str, schema: StructType) -> None:
    """Create an empty table if it does not exist, so it can be read before the first batch."""
    with store.transaction() as draft:
        if table not in draft.tables:
            draft.set_parts(table, schema, {})


def start(
    job_name: str,
    df: DataFrame,
    store: TableStore,
    process_batch: Callable[[Draft, DataFrame], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a streaming query, checkpointed in the store under `job_name` so that it resumes on restart.

    All of a batch's table changes are committed atomically with its batch ID. If Spark replays a batch
    after a crash, it is identified by that ID and skipped. Batch IDs reset if the checkpoint directory
    is lost, so the query then fails rather than skipping or duplicating rows.
    """
    checkpoint_dir = f"{store.root}/progress/{job_name}"

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(store.files.read_text(f"{checkpoint_dir}/metadata"))["id"]
        with store.transaction() as draft:
            last_commit = draft.notes.get("streams", {}).get(
                job_name, {"query_id": query_id, "batch_id": -1}
            )
            if last_commit["query_id"] != query_id:
                raise ControlError(
                    f"{checkpoint_dir} is not the progress that the stored tables were built with"
                )
            if batch_id > last_commit["batch_id"]:
                process_batch(draft, batch_df)
                draft.notes.setdefault("streams", {})[job_name] = {
                    "query_id": query_id,
                    "batch_id": batch_id,
                }

    return (
        df.writeStream.foreachBatch(process_batch_once)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )

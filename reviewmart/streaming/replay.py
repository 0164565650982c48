"""Run streaming jobs on the currently available data, and replay stored rows through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reviewmart.sources.files import FileSystemClient
from reviewmart.sources.scratch import new_scratch_path


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Resume a query from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    rows: DataFrame, job: Callable[[DataFrame], DataStreamWriter], num_batches: int = 3
) -> None:
    """Backfill a streaming job's tables by replaying historical rows through it.

    All rows are passed to the job unchanged, in read order, through a file stream source. They are
    split into ``num_batches`` batches of roughly equal size, and the job is stopped after each.
    """
    spark = rows.sparkSession
    replay_dir = new_scratch_path(spark, "replay")
    fs = FileSystemClient(spark, replay_dir)
    indexed = rows.withColumn("place", F.monotonically_increasing_id())
    bounds = indexed.approxQuantile(
        "place", [n / num_batches for n in range(1, num_batches)], 0.01
    )
    batch_index = sum(
        ((F.col("place") > int(bound)).cast("int") for bound in bounds), F.lit(0)
    )
    batched = indexed.select(*rows.columns, batch_index.alias("delivery"))
    batched.write.partitionBy("delivery").parquet(f"{replay_dir}/waiting")

    fs.make_folder(f"{replay_dir}/inbox")
    reader = spark.readStream.schema(rows.schema).option("recursiveFileLookup", "true")
    writer = job(reader.parquet(f"{replay_dir}/inbox"))
    for batch_number in range(num_batches):
        batch_dir = f"{replay_dir}/waiting/delivery={batch_number}"
        if fs.exists(batch_dir):
            fs.rename(batch_dir, f"{replay_dir}/inbox/{batch_number}")
            run_available_now(writer, f"{replay_dir}/progress")
    fs.remove(replay_dir)

"""Replay a stored table through a streaming job, for backfills or comparison with the equivalent batch job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from phrasemill.sources import filesystem
from phrasemill.streaming.base import StreamJob


def replay(source_df: DataFrame, job: StreamJob, n_batches: int = 3) -> DataFrame:
    """Feed a Parquet scan to the job's input directory in batches, run the job after each, and return its output.

    The job stops after every batch and resumes from its checkpoint. Rows are assigned round-robin, so duplicates and
    updates arrive out of order and in different batches from the original records.
    """
    spark = source_df.sparkSession
    staging_dir = f"{job.folder}/waiting"
    input_dir = f"{job.folder}/inbox"
    batched_df = source_df.withColumn(
        "delivery", col("_metadata.row_index") % n_batches
    )
    batched_df.write.partitionBy("delivery").parquet(staging_dir)
    stream_df = spark.readStream.schema(source_df.schema).parquet(f"{input_dir}/*")
    for batch_index in range(n_batches):
        if filesystem.exists(spark, f"{staging_dir}/delivery={batch_index}"):
            filesystem.move(
                spark,
                f"{staging_dir}/delivery={batch_index}",
                f"{input_dir}/{batch_index}",
            )
        else:
            spark.createDataFrame([], source_df.schema).write.parquet(
                f"{input_dir}/{batch_index}"
            )
        job.start(stream_df).awaitTermination()
    return job.read()

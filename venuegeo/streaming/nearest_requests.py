"""Answer nearest-bar requests continuously as they arrive.

The request table is read as a file stream.  Each micro-batch keeps the requests
that no earlier batch has seen, stores them, validates their locations (invalid
ones go to a quarantine folder) and answers the rest against the static bar layer
with the exact k-nearest join.  So neither the order in which files arrive nor
how late a request or a repeated delivery comes makes a difference.

Exactly-once output: the stream's checkpoint records which input was consumed,
and every micro-batch writes to its own ``batch_id`` folders with overwrite.  It
compares its requests with those of earlier batch ids only, so a batch replayed
after a failure gives the same output again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from venuegeo.operators import nearest
from venuegeo.sources import readers
from venuegeo.sources.store import state_folder

REQUEST_SCHEMA = "request_id bigint, location string, requested_at timestamp, received_at timestamp"


def _answer_batch(venues: DataFrame, k: int, state_dir: str):
    received = f"{state_dir}/requests"

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["request_id"])
        if batch_id > 0:
            earlier = spark.read.schema("request_id bigint, batch_id bigint").parquet(received)
            fresh = fresh.join(earlier.where(F.col("batch_id") < batch_id), "request_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{received}/batch_id={batch_id}")
        loaded = readers.request_locations(
            spark.read.schema(REQUEST_SCHEMA).parquet(f"{received}/batch_id={batch_id}"))
        loaded.quarantine.write.mode("overwrite").parquet(f"{state_dir}/quarantine/batch_id={batch_id}")
        answers = nearest.nearest_batch(loaded.rows, venues, k)
        answers.write.mode("overwrite").parquet(f"{state_dir}/answers/batch_id={batch_id}")
    return run


def run_request_stream(spark: SparkSession, requests_path: str, venues: DataFrame, state_dir: str,
                       k: int = 5, available_now: bool = True):
    """Start (or resume) the stream over the Parquet table at ``requests_path``, a file or a
    folder of part files; returns the streaming query handle.

    ``state_dir`` holds the checkpoint, requests, answers and quarantine; reusing it
    resumes where a stopped run left off."""
    # A stream takes a single file only by a glob; this one matches just the path itself.
    source = f"{requests_path[:-1]}[{requests_path[-1]}]"
    stream = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", 64).parquet(source)
    writer = (stream.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
              .foreachBatch(_answer_batch(venues, k, state_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_answers(spark: SparkSession, state_dir: str) -> DataFrame:
    """All answers written so far."""
    return spark.read.parquet(f"{state_dir}/answers").drop("batch_id")


def answer_request_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                          k: int = 5) -> DataFrame:
    """Run the request stream over the stored request table until it has
    consumed everything available, then return every answer.

    The default state folder lies under the session's checkpoint folder and belongs to the
    tables as they are: calling again resumes the same stream and answers nothing twice, also after
    further request files have arrived, while replaced requests or bars are answered anew."""
    if state_dir is None:
        state_dir = state_folder(spark, "nearest-request-stream", data_dir, ["bar_points"], growing="query_points")
    venues = readers.venue_layer(readers.read_table(spark, data_dir, "bar_points"))
    query = run_request_stream(spark, f"{data_dir}/query_points.parquet", venues, state_dir, k)
    query.awaitTermination()
    return read_answers(spark, state_dir).select("request_id", "rank", "ogc_fid", "name", "distance")

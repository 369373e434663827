"""Answering prediction requests as they arrive in the request log.

The model is loaded once when the stream starts. A request id seen before is
dropped by keyed streaming state, however late its second delivery comes, so
every request is answered exactly once; the checkpoint and the file sink's
commit log make restarts neither lose nor repeat an answer. Answers do not
depend on arrival time, so late requests need no special handling.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.plans.requests import LinearVolumeModel, answer, parse_queries, validate
from tickwise.schemas import REQUEST_SCHEMA

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_answer_stream(
    spark: SparkSession,
    source: str,
    model: LinearVolumeModel,
    output: str,
    checkpoint: str,
    glob: str = "*.parquet",
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the answer to every new request id of the log at ``source`` to ``output``."""
    requests = (
        spark.readStream.schema(REQUEST_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
        .select("request_id", "query")
    )
    fresh = requests.dropDuplicates(["request_id"])
    validated = validate(parse_queries(fresh))
    answers = answer(validated, model.predict(F.col("vol"), F.col("med")))
    writer = answers.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    # Every answered id is remembered, so the state belongs on disk. A query keeps the setting it starts with.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start(output)
    finally:
        spark.conf.set(STATE_STORE, before) if before else spark.conf.unset(STATE_STORE)

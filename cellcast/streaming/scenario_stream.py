"""Streaming answers to scenario requests with the rule score, once per request id.

Deduplication keeps every answered request id in the streaming state (no watermark), so a
repeat is never answered again however late it arrives. Since these ids only become more, they are
kept on the executors' disks (RocksDB) instead of in their memory; the state store is checkpointed
with the query. The file sink commits each batch exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from cellcast.functions.rules import demand_tier, rule_score

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SCENARIO_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("requested_at", T.TimestampType()),
    T.StructField("geohash", T.StringType()), T.StructField("day", T.IntegerType()),
    T.StructField("timestamp", T.StringType()), T.StructField("RoadType", T.StringType()),
    T.StructField("NumberofLanes", T.IntegerType()), T.StructField("LargeVehicles", T.StringType()),
    T.StructField("Landmarks", T.StringType()), T.StructField("Temperature", T.DoubleType()),
    T.StructField("Weather", T.StringType()),
])


def stream_scenario_fallback(spark: SparkSession, requests_path: str, out_dir: str, checkpoint_dir: str,
                             max_files: int | None = None, available_now: bool = True,
                             timeout: float | None = None):
    """Appends (request_id, demand, tier) for each newly seen request id to ``out_dir``."""
    reader = spark.readStream.schema(SCENARIO_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    requests = reader.parquet(requests_path)
    answers = (requests.dropDuplicates(["request_id"])
               .withColumn("demand", rule_score())
               .withColumn("tier", demand_tier("demand"))
               .select("request_id", "demand", "tier"))
    builder = (answers.writeStream.format("parquet").outputMode("append")
               .option("checkpointLocation", checkpoint_dir).option("path", out_dir))
    # The query keeps the state store that is set when it starts.
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STATE_STORE)
    try:
        q = builder.trigger(availableNow=True).start() if available_now else builder.start()
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)
    if available_now:
        q.awaitTermination(timeout)
    return q

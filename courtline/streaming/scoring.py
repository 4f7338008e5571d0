"""Score game states as they arrive.

The model is loaded once when the query starts; applying it is a stateless
projection of the stream, so the file sink's commit log gives exactly-once,
append-only output: each request id once, whatever the batching, late
arrivals or restarts. Rejected states go to a second sink with their errors.
No state or watermark is needed because nothing is aggregated.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtline import schemas
from courtline.functions.features import feature_map
from courtline.operators import features as fe
from courtline.operators import model as mo


def score_stream(spark: SparkSession, states_path: str, model_path: str, output_path: str,
                 rejected_path: str, checkpoint_path: str,
                 max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the scoring query and the rejected-states query; returns both."""
    model = mo.load(model_path)
    reader = spark.readStream.schema(schemas.GAME_STATES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    states = reader.parquet(states_path)

    scored = mo.home_win_probability(model, fe.state_features(states)).select(
        "request_id", "home_win_probability", F.lit(model_path).alias("model_path"),
        feature_map().alias("features"))
    rejected = (fe.validate_states(states).where(~F.col("valid"))
                .select("request_id", "received_at", "errors"))

    def sink(df, path, name):
        w = (df.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{checkpoint_path}/{name}"))
        w = w.trigger(availableNow=True) if available_now else w.trigger(
            processingTime="10 seconds")
        return w.start(path)

    return sink(scored, output_path, "scored"), sink(rejected, rejected_path, "rejected")

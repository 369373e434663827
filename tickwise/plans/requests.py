"""Prediction requests: parsing, validation and scoring with a saved model.

A request carries two query parameters, ``vol_moving_avg`` and
``adj_close_rolling_med``. It is answered with an integer volume (status 200)
or an error (status 400). Answers are computed for whole tables of requests,
so one bad request never fails a job and every rule runs JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.text import parse_request_number, query_param
from tickwise.plans import models as M
from tickwise.plans.training import stored_training_rows
from tickwise.schemas import FEATURE_NAMES
from tickwise.sources.sinks import run_dir, write_parquet
from tickwise.sources.tables import read_table

# Error texts of rejected requests.
MISSING_VALUES = "You need to supply both vol_moving_avg and adj_close_rolling_med"
NOT_FINITE = "vol_moving_avg and adj_close_rolling_med must be finite numbers"
OUT_OF_RANGE = "prediction out of range"

REGISTRY_COLUMNS = ["model_id", "model_name", "created_at", "coefficients", "intercept"]


# --- model registry ----------------------------------------------------------


def select_model(registry: DataFrame, model_id: int | None = None) -> DataFrame:
    """The registry row scoring loads: ``model_id`` if present, else the newest.

    Newest means the latest ``created_at``, ties going to the greater id. The
    registry is a small dimension; the top-1 is computed distributed.
    """
    wanted = F.lit(False) if model_id is None else (F.col("model_id") == F.lit(model_id))
    return (
        registry.select(*REGISTRY_COLUMNS)
        .orderBy(wanted.desc(), F.col("created_at").desc_nulls_last(), F.col("model_id").desc())
        .limit(1)
    )


@dataclass(frozen=True)
class LinearVolumeModel:
    """A saved linear volume model: prediction = intercept + sum(coefficients[i] * input[i])."""

    model_id: int
    model_name: str
    coefficients: tuple[float, ...]
    intercept: float

    def predict(self, *inputs: Column) -> Column:
        out = F.lit(self.intercept)
        for c, x in zip(self.coefficients, inputs, strict=True):
            out = out + F.lit(c) * x
        return out


def load_registry_model(registry: DataFrame, model_id: int | None = None) -> LinearVolumeModel:
    """Load one registry model (one small row) for scoring, once per run."""
    row = select_model(registry, model_id).first()
    if row is None:
        raise ValueError("the model registry is empty")
    return LinearVolumeModel(
        model_id=int(row["model_id"]),
        model_name=row["model_name"],
        coefficients=tuple(float(c) for c in row["coefficients"]),
        intercept=float(row["intercept"]),
    )


def registry_model(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> LinearVolumeModel:
    return load_registry_model(read_table(spark, tables_dir, "model_registry"), model_id)


# --- requests ----------------------------------------------------------------


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; rows sharing an id are copies of one request.

    Copies are whole-row duplicates, so a hash-based distinct on (id, query)
    removes them with map-side combining and no sort of the query texts.
    """
    return requests.select("request_id", "query").distinct()


def parse_queries(requests: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``vol_text`` and ``med_text``: the decoded values of the two parameters; the columns ``keep`` are copied."""
    return requests.select(
        "request_id",
        *keep,
        query_param("query", "vol_moving_avg").alias("vol_text"),
        query_param("query", "adj_close_rolling_med").alias("med_text"),
    )


def validate(parsed: DataFrame) -> DataFrame:
    """Add ``status``, ``error`` and the parsed numbers ``vol``/``med`` (null unless accepted)."""
    vol = parse_request_number("vol_text")
    med = parse_request_number("med_text")
    missing = (F.coalesce(F.col("vol_text"), F.lit("")) == "") | (F.coalesce(F.col("med_text"), F.lit("")) == "")
    staged = parsed.withColumn("_vol", vol).withColumn("_med", med)
    bad_number = F.col("_vol").isNull() | F.col("_med").isNull()
    status = F.when(missing | bad_number, F.lit(400)).otherwise(F.lit(200))
    error = F.when(missing, F.lit(MISSING_VALUES)).when(bad_number, F.lit(NOT_FINITE))
    ok = status == 200
    return staged.select(
        "*",
        status.alias("status"),
        error.alias("error"),
    ).select(
        *parsed.columns,
        "status",
        "error",
        F.when(ok, F.col("_vol")).alias("vol"),
        F.when(ok, F.col("_med")).alias("med"),
    )


def truncated_volume(prediction: Column) -> Column:
    """Truncate toward zero into a 64-bit volume; null if not finite or out of range."""
    return F.when((prediction >= -(2.0**63)) & (prediction < 2.0**63), prediction.try_cast("bigint"))


def answer(validated: DataFrame, prediction: Column, keep: Sequence[str] = ()) -> DataFrame:
    """``status``, ``volume`` and ``error`` from validated requests and a prediction column; the columns ``keep`` are copied."""
    volume = F.when(F.col("status") == 200, truncated_volume(prediction))
    out_of_range = (F.col("status") == 200) & volume.isNull()
    return validated.select(
        "request_id",
        F.when(out_of_range, F.lit(400)).otherwise(F.col("status")).cast("int").alias("status"),
        volume.alias("volume"),
        F.when(out_of_range, F.lit(OUT_OF_RANGE)).otherwise(F.col("error")).alias("error"),
        *keep,
    )


def score_with_linear(requests: DataFrame, model: LinearVolumeModel) -> DataFrame:
    """Answer distinct requests with a linear registry model."""
    v = validate(parse_queries(distinct_requests(requests)))
    return answer(v, model.predict(F.col("vol"), F.col("med")))


def score_with_pipeline(requests: DataFrame, model: PipelineModel) -> DataFrame:
    """Answer distinct requests with a saved MLlib pipeline model (e.g. the forest).

    Rejected requests are given placeholder inputs so the model can run on
    every row; their output is masked by status, never judged by its value.
    """
    v = validate(parse_queries(distinct_requests(requests)))
    inputs = v.withColumn(FEATURE_NAMES[0], F.coalesce("vol", F.lit(0.0))).withColumn(
        FEATURE_NAMES[1], F.coalesce("med", F.lit(0.0))
    )
    scored = M.score(model, inputs)
    return answer(scored, F.col("prediction"))


def response_bodies(answers: DataFrame) -> DataFrame:
    """The JSON body of each answer: {"volume":N} for status 200, else {"error":"..."}."""
    body = F.when(F.col("status") == 200, F.to_json(F.struct("volume"))).otherwise(F.to_json(F.struct("error")))
    return answers.select("request_id", "status", body.alias("body"))


def literal_requests(spark: SparkSession, pairs: list[tuple[str | None, str | None]]) -> DataFrame:
    """A request table from (vol text, med text) pairs, numbered from 0 by position."""
    rows = [(i, v, m) for i, (v, m) in enumerate(pairs)]
    return spark.createDataFrame(rows, "position int, vol_text string, med_text string")


def score_literal(requests: DataFrame, model: LinearVolumeModel) -> DataFrame:
    """Answer literal (vol text, med text) requests, taken as they stand (no URL decoding)."""
    v = validate(requests.withColumnRenamed("position", "request_id"))
    out = answer(v, model.predict(F.col("vol"), F.col("med")))
    return out.select(F.col("request_id").cast("int").alias("position"), "status", "volume", "error")


# --- jobs over the source tables -------------------------------------------


def request_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The logged requests (id and raw query string)."""
    return read_table(spark, tables_dir, "predict_requests", ["request_id", "query"])


def select_serving_model(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """The registry row that scoring loads."""
    return select_model(read_table(spark, tables_dir, "model_registry"), model_id)


def parse_request_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two raw feature texts of every distinct logged request."""
    return parse_queries(distinct_requests(request_log(spark, tables_dir)))


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept (200) or reject (400, with the reason) every distinct logged request."""
    return validate(parse_request_query(spark, tables_dir)).select("request_id", F.col("status").cast("int"), "error")


def parse_request_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two feature values of every accepted request as numbers."""
    v = validate(parse_request_query(spark, tables_dir))
    return v.where(F.col("status") == 200).select(
        "request_id", F.col("vol").alias("vol_moving_avg"), F.col("med").alias("adj_close_rolling_med")
    )


def score_request_log(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """Answer every logged request with one registry model; the answers are stored as a table."""
    model = registry_model(spark, tables_dir, model_id)
    answers = score_with_linear(request_log(spark, tables_dir), model)
    path = write_parquet(answers, f"{run_dir(spark, 'answers')}/answers")
    return spark.read.parquet(path)


def response_json(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """The JSON body the endpoint returns for every distinct logged request."""
    model = registry_model(spark, tables_dir, model_id)
    return response_bodies(score_with_linear(request_log(spark, tables_dir), model))


def score_literal_requests(
    spark: SparkSession, tables_dir: str, pairs: list[tuple[str | None, str | None]], model_id: int | None = None
) -> DataFrame:
    """Score hand-written (vol text, med text) requests with a registry model."""
    model = registry_model(spark, tables_dir, model_id)
    return score_literal(literal_requests(spark, pairs), model)


def score_requests_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged request with the forest trained on all complete feature rows."""
    forest = M.fit_forest(stored_training_rows(spark, tables_dir))  # trained once per run
    return score_with_pipeline(request_log(spark, tables_dir), forest)

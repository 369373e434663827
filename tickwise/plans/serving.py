"""How prediction serving goes: answers, refusals and requests beyond what the model has seen."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans import requests as Q
from tickwise.plans.drift import training_days
from tickwise.plans.training import training_rows
from tickwise.schemas import FEATURE_NAMES
from tickwise.sources.tables import read_table


def trained_ranges(rows: DataFrame, trained_from, trained_through) -> tuple | None:
    """The least and the greatest value of each feature on the training days, one after the other; None without rows."""
    days = rows.where(F.col("Date").between(F.lit(trained_from), F.lit(trained_through)))
    found = tuple(days.agg(*[f(c) for c in FEATURE_NAMES for f in (F.min, F.max)]).first())
    return None if found[0] is None else found


def daily_report(requests: DataFrame, model: Q.LinearVolumeModel, ranges: tuple | None) -> DataFrame:
    """Per UTC day of arrival: requests answered, refused by reason, and answered beyond the trained values.

    A request logged more than once counts once.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int"))
    once = requests.select("request_id", "query", day.alias("day")).distinct()
    checked = Q.validate(Q.parse_queries(once, keep=("day",)))
    answers = Q.answer(checked, model.predict(F.col("vol"), F.col("med")), keep=("day", "vol", "med"))
    answered = F.col("status") == 200
    beyond = F.lit(None).cast("bigint")
    if ranges:
        beyond = F.count_if(answered & ~(F.col("vol").between(*ranges[:2]) & F.col("med").between(*ranges[2:])))
    refused = {"missing_value": Q.MISSING_VALUES, "not_a_number": Q.NOT_FINITE, "out_of_range": Q.OUT_OF_RANGE}
    return answers.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(answered).alias("answered"),
        *[F.count_if(F.col("error") == text).alias(name) for name, text in refused.items()],
        beyond.alias("beyond_training"),
    )


def serving_report_by_day(spark: SparkSession, tables_dir: str, model_id: int | None = None) -> DataFrame:
    """The daily report of the request log for one registry model, by default the newest."""
    model = Q.registry_model(spark, tables_dir, model_id)
    ranges = trained_ranges(training_rows(spark, tables_dir), *training_days(spark, tables_dir, model.model_id))
    return daily_report(read_table(spark, tables_dir, "predict_requests"), model, ranges)

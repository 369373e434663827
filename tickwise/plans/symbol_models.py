"""A linear volume model for every symbol, compared with the one that all symbols share.

A symbol's elastic net on two features follows from its counts, means and
covariances alone. Spark sums these by symbol, so all models together take one
aggregation, however many symbols there are and however long one history is.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans import models as M
from tickwise.plans.requests import LinearVolumeModel, registry_model
from tickwise.plans.training import training_rows
from tickwise.schemas import FEATURE_NAMES, LABEL
from tickwise.sources.sinks import materialize, run_dir


def elastic_nets(m: pd.DataFrame, reg_param: float = M.LINEAR_REG_PARAM, elastic_net: float = M.LINEAR_ELASTIC_NET) -> pd.DataFrame:
    """The weights of both features and the intercept for each row of moments.

    ``m`` has the means ``m1``, ``m2``, ``my``, variances ``v1``, ``v2``, ``vy`` and
    covariances ``c12``, ``c1y``, ``c2y``. On standardised values the minimiser
    has one of nine patterns of signs; each gives a linear system, and the best
    solution that keeps its own signs is the minimiser. A constant feature or
    label gives weights of zero.
    """
    s1, s2, sy = (np.sqrt(m[v].to_numpy()) for v in ("v1", "v2", "vy"))

    def ratio(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(len(m)), where=b > 0)

    r = np.clip(ratio(m["c12"].to_numpy(), s1 * s2), -1, 1)
    c1, c2 = ratio(m["c1y"].to_numpy(), s1 * sy), ratio(m["c2y"].to_numpy(), s2 * sy)
    penalty = ratio(np.full(len(m), reg_param), sy)
    lasso, ridge = elastic_net * penalty, (1 - elastic_net) * penalty
    best, b1, b2 = np.zeros(len(m)), np.zeros(len(m)), np.zeros(len(m))
    for t1, t2 in itertools.product((-1, 0, 1), repeat=2):
        u1, u2, rr = (c1 - lasso * t1) * abs(t1), (c2 - lasso * t2) * abs(t2), r * abs(t1 * t2)
        room = (1 + ridge) ** 2 - rr**2
        x1, x2 = ratio((1 + ridge) * u1 - rr * u2, room), ratio((1 + ridge) * u2 - rr * u1, room)
        loss = (x1**2 + x2**2) * (1 + ridge) / 2 + r * x1 * x2 - c1 * x1 - c2 * x2 + lasso * (abs(x1) + abs(x2))
        better = (x1 * t1 >= 0) & (x2 * t2 >= 0) & (loss < best)
        best, b1, b2 = np.where(better, loss, best), np.where(better, x1, b1), np.where(better, x2, b2)
    w1, w2 = ratio(b1 * sy, s1), ratio(b2 * sy, s2)
    return pd.DataFrame({"coef_avg": w1, "coef_median": w2, "intercept": m["my"] - w1 * m["m1"] - w2 * m["m2"]})


def fitted_by_symbol(train: DataFrame) -> DataFrame:
    """(Symbol, coef_avg, coef_median, intercept): each symbol's elastic net over its rows."""
    x1, x2, y = (F.col(c).cast("double") for c in (*FEATURE_NAMES, LABEL))
    pairs = {"c12": (x1, x2), "c1y": (x1, y), "c2y": (x2, y)}
    moments = train.groupBy("Symbol").agg(
        *[F.avg(c).alias(f"m{i}") for i, c in (("1", x1), ("2", x2), ("y", y))],
        *[F.var_pop(c).alias(f"v{i}") for i, c in (("1", x1), ("2", x2), ("y", y))],
        *[F.covar_pop(*c).alias(name) for name, c in pairs.items()],
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.concat([batch[["Symbol"]], elastic_nets(batch)], axis=1)

    return moments.mapInPandas(solve, "Symbol string, coef_avg double, coef_median double, intercept double")


def compared(rows: DataFrame, shared: LinearVolumeModel, test_days: int = 90, models_path: str | None = None) -> DataFrame:
    """One row per symbol: its training and test rows, and the errors of its own and of the shared model on the test rows.

    The test rows are dated fewer than ``test_days`` days before the symbol's own
    latest date. ``rows`` are complete feature rows, stored, as they are read
    several times. All models are written to the new folder ``models_path``. A
    symbol without training rows has no model and a null error.
    """
    last = rows.groupBy("Symbol").agg(F.max("Date").alias("last"))
    split = rows.select("Symbol", "Date", *FEATURE_NAMES, LABEL).join(last, "Symbol").withColumn("is_test", F.date_diff("last", "Date") < test_days)
    models = fitted_by_symbol(split.where("not is_test"))
    if models_path:
        models.write.mode("error").parquet(models_path)
        models = rows.sparkSession.read.parquet(models_path)
    x1, x2 = map(F.col, FEATURE_NAMES)
    own = F.col("intercept") + F.col("coef_avg") * x1 + F.col("coef_median") * x2
    rmse = lambda p: F.sqrt(F.avg(F.when(F.col("is_test"), F.pow(F.col(LABEL) - p, F.lit(2)))))
    return (
        split.join(models, "Symbol", "left")
        .groupBy("Symbol")
        .agg(
            F.count_if(~F.col("is_test")).alias("train_rows"),
            F.count_if("is_test").alias("test_rows"),
            rmse(own).alias("own_rmse"),
            rmse(shared.predict(x1, x2)).alias("shared_rmse"),
        )
    )


# --- jobs over the source tables -------------------------------------------


def fit_symbol_models(spark: SparkSession, tables_dir: str, test_days: int = 90, model_id: int | None = None) -> DataFrame:
    """A model of its own for every symbol, saved together, and its error on the latest days beside that of a registry model."""
    rows = materialize(spark, training_rows(spark, tables_dir).select("Symbol", "Date", *FEATURE_NAMES, LABEL), "symbol-rows")
    path = f"{run_dir(spark, 'models')}/{M.model_name('ps-lr-symbols')}"
    return compared(rows, registry_model(spark, tables_dir, model_id), test_days, path)

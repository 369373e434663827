"""Volume models on MLlib: elastic-net linear regression and random forest.

Both are ``PipelineModel``s that take the two rolling features (moving average
first, median second) and make the model input of them, so one saved format
serves both kinds. Training is distributed: the linear model
aggregates the normal equations in one pass and solves the two-feature
elastic net on the driver; the forest grows its trees from aggregated
histograms, over many rows from sums per bin. No training row is collected.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise.operators.metrics import regression_metrics
from tickwise.operators.sampling import with_random_key
from tickwise.plans.summed_forest import BIN_COLUMNS, fit_from_sums
from tickwise.schemas import FEATURE_NAMES, LABEL

log = logging.getLogger("tickwise.models")

# Settings of the elastic-net volume model.
LINEAR_MAX_ITER = 10
LINEAR_REG_PARAM = 0.3
LINEAR_ELASTIC_NET = 0.8

# Settings of the random-forest volume model.
FOREST_TREES = 100
FOREST_SEED = 42
PARTITION_ROWS = 1_000_000
SMALL_PARTITION_ROWS, SMALL_PARTITIONS = 10_000, 8
FOREST_MAX_DEPTH = 8
FOREST_MAX_BINS = 64
# Up to so many rows, MLlib's forest over the rows themselves is the faster one.
DIRECT_FOREST_ROWS = 1_000_000

LINEAR_KIND = "ps-lr"
FOREST_KIND = "ps-rf"


def assembler(features: list[str] | None = None) -> VectorAssembler:
    """Packs the features, in order, into the ``features`` vector; a null is an error."""
    return VectorAssembler(inputCols=features or list(FEATURE_NAMES), outputCol="features", handleInvalid="error")


def assembled(df: DataFrame, label: str = LABEL) -> DataFrame:
    """The model input of each row: ``features`` as an array of two doubles, and the label."""
    vec = assembler().transform(df)
    return vec.select(vector_to_array("features").alias("features"), F.col(label))


def linear_estimator(
    max_iter: int = LINEAR_MAX_ITER, reg_param: float = LINEAR_REG_PARAM, elastic_net: float = LINEAR_ELASTIC_NET
) -> Pipeline:
    lr = LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        standardization=True,
        fitIntercept=True,
    )
    return Pipeline(stages=[assembler(), lr])


def forest_estimator(
    trees: int = FOREST_TREES, seed: int = FOREST_SEED, max_depth: int = FOREST_MAX_DEPTH, max_bins: int = FOREST_MAX_BINS
) -> Pipeline:
    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=trees,
        seed=seed,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="all",
        bootstrap=True,
        subsamplingRate=1.0,
    )
    return Pipeline(stages=[assembler(), rf])


def forest_partitions(rows: int) -> int:
    """Into how many parts a forest's rows are dealt: about a million each, fewer where that leaves cores idle."""
    return max(1, -(-rows // PARTITION_ROWS), min(SMALL_PARTITIONS, -(-rows // SMALL_PARTITION_ROWS)))


def placed_by_content(rows: DataFrame) -> DataFrame:
    """The rows in an order and in partitions that follow from their values and number alone; equal rows are spread.

    The forest draws its samples by partition and position, so this makes it
    independent of how its input is laid out.
    """
    partitions = forest_partitions(rows.count())
    keyed = with_random_key(rows, "forest", FOREST_SEED)
    part = F.floor(F.col("_key") * partitions).cast("int")
    return keyed.repartitionById(partitions, part).sortWithinPartitions("_key", *rows.columns).select(*rows.columns)


def _fit(estimator: Pipeline, rows: DataFrame) -> PipelineModel:
    train = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return estimator.fit(train)
    finally:
        train.unpersist()


def fit_linear(rows: DataFrame, **params) -> PipelineModel:
    """Elastic-net fit of Volume on the two features (defaults: 10 iterations, 0.3, 0.8)."""
    return _fit(linear_estimator(**params), rows.select(*FEATURE_NAMES, LABEL))


def fit_forest(rows: DataFrame, max_depth: int = FOREST_MAX_DEPTH, **params) -> PipelineModel:
    """Random forest of Volume: 100 trees, seed 42, every feature tried at each split.

    Equal rows and seed give the same forest on any cluster.
    """
    return fit_forests(rows, [max_depth], **params)[max_depth]


def fit_forests(
    rows: DataFrame, depths: Sequence[int], trees: int = FOREST_TREES, seed: int = FOREST_SEED, max_bins: int = FOREST_MAX_BINS
) -> dict[int, PipelineModel]:
    """A forest for each depth of trees over the same rows, which are placed or summed up once."""
    rows = rows.select(*FEATURE_NAMES, LABEL)
    forests = [forest_estimator(trees, seed, depth, max_bins) for depth in depths]
    count = rows.count()
    if count > DIRECT_FOREST_ROWS:
        fitted = fit_from_sums(rows, [forest.getStages()[-1] for forest in forests], forest_partitions(count))
        return dict(zip(depths, fitted, strict=True))
    placed = placed_by_content(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return {depth: forest.fit(placed) for depth, forest in zip(depths, forests, strict=True)}
    finally:
        placed.unpersist()


def score(model: PipelineModel, rows: DataFrame, prediction: str = "prediction") -> DataFrame:
    """Add the model's prediction to every row (rows keep all their columns)."""
    out = model.transform(rows).drop("features", *BIN_COLUMNS)
    return out if prediction == "prediction" else out.withColumnRenamed("prediction", prediction)


def linear_stage(model: PipelineModel) -> LinearRegressionModel:
    return model.stages[-1]


@dataclass(frozen=True)
class LinearFit:
    """Coefficients (moving average, median), intercept and optimizer trace of a linear fit."""

    coef_avg: float
    coef_median: float
    intercept: float
    iterations: int
    objective_history: tuple[float, ...]


def linear_fit(model: PipelineModel) -> LinearFit:
    lr = linear_stage(model)
    coefs = lr.coefficients.toArray().tolist()
    summary = lr.summary
    return LinearFit(
        coef_avg=float(coefs[0]) + 0.0,
        coef_median=float(coefs[1]) + 0.0,
        intercept=float(lr.intercept),
        iterations=int(summary.totalIterations),
        objective_history=tuple(float(v) for v in summary.objectiveHistory),
    )


_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("coef_avg", T.DoubleType()),
        T.StructField("coef_median", T.DoubleType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("iterations", T.IntegerType()),
    ]
)


def coefficients_frame(spark: SparkSession, fit: LinearFit) -> DataFrame:
    """One row with the fit's coefficients, intercept and iteration count."""
    return spark.createDataFrame([(fit.coef_avg, fit.coef_median, fit.intercept, fit.iterations)], _REPORT_SCHEMA)


def training_report(spark: SparkSession, model: PipelineModel, train: DataFrame) -> DataFrame:
    """Linear training report: coefficients, intercept, RMSE and R-squared on ``train``,
    the training row count and the iterations used."""
    fit = linear_fit(model)
    metrics = regression_metrics(score(model, train.select(*FEATURE_NAMES, LABEL)), metrics=("rmse", "r2", "rows"))
    return metrics.select(
        F.lit(fit.coef_avg).alias("coef_avg"),
        F.lit(fit.coef_median).alias("coef_median"),
        F.lit(fit.intercept).alias("intercept"),
        "rmse",
        "r2",
        "rows",
        F.lit(fit.iterations).cast("int").alias("iterations"),
    )


def objective_history_frame(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """The optimizer's objective after each iteration: (iteration, objective)."""
    hist = linear_fit(model).objective_history
    schema = "iteration int, objective double"
    return spark.createDataFrame([(i, v) for i, v in enumerate(hist)], schema)


def model_name(kind: str, when: _dt.datetime | None = None) -> str:
    """``<YYYYMMDD-HHMMSS>-<kind>-model``: the folder name of a model saved at ``when``."""
    return f"{(when or _dt.datetime.now()).strftime('%Y%m%d-%H%M%S')}-{kind}-model"


def save_model(model: PipelineModel, models_dir: str, kind: str, report: DataFrame | None = None) -> str:
    """Save under ``<models_dir>/<YYYYMMDD-HHMMSS>-<kind>-model``; never overwrites.

    The training report, which a reloaded model no longer carries, is stored
    beside the model as ``<model folder>-report``.
    """
    path = f"{models_dir.rstrip('/')}/{model_name(kind)}"
    model.write().save(path)  # raises if the folder already exists
    if report is not None:
        report.write.mode("errorifexists").parquet(f"{path}-report")
        for row in model_report(report.sparkSession, path).collect():
            log.info("model %s report: %s", path, row.asDict())
    return path


def model_report(spark: SparkSession, path: str) -> DataFrame:
    """The report stored beside a saved model."""
    return spark.read.parquet(f"{path}-report")


def load_model(path: str, fallback: str | None = None) -> PipelineModel:
    """Load a saved model; if that fails and ``fallback`` is given, load that one instead."""
    try:
        return PipelineModel.load(path)
    except Exception:
        if fallback is None:
            raise
        log.warning("model %s could not be loaded, using %s", path, fallback)
        return PipelineModel.load(fallback)

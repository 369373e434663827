"""Training jobs: the training set, both volume models, their reports and evaluations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import sampling as S
from tickwise.operators.metrics import regression_metrics
from tickwise.plans import models as M
from tickwise.plans.features import features_frame, stored_feature_table
from tickwise.schemas import FEATURE_COLUMNS, FEATURE_NAMES, LABEL
from tickwise.sources.sinks import materialize, run_dir

MODEL_COLUMNS = [*FEATURE_NAMES, LABEL]


def complete_rows(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Feature rows with a value in every column (or in ``columns``), as training needs."""
    return S.drop_incomplete(features, columns)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows computed from the source tables."""
    return complete_rows(features_frame(spark, tables_dir))


def stored_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete feature rows written once to the shared folder, for jobs that fit and then score."""
    return materialize(spark, training_rows(spark, tables_dir), "training-rows")


def stored_split(rows: DataFrame, seed: int) -> DataFrame:
    """The model's columns of all rows with their side of the seeded 80/20 split, drawn on whole rows and stored once."""
    split = S.split_train_test(rows, seed=seed).select(*MODEL_COLUMNS, "is_train")
    return materialize(rows.sparkSession, split, "training-split")


def _evaluate(model, rows: DataFrame, name: str, row_set: str | None = None) -> DataFrame:
    scored = M.score(model, rows.select(*MODEL_COLUMNS))
    m = regression_metrics(scored, metrics=("rows", "mae", "rmse", "r2"))
    cols = [F.lit(name).alias("model")]
    if row_set is not None:
        cols.append(F.lit(row_set).alias("row_set"))
    return m.select(*cols, "rows", "mae", "rmse", "r2")


def _fit_kind(kind: str, rows: DataFrame):
    if kind == "linear":
        return M.fit_linear(rows)
    if kind == "forest":
        return M.fit_forest(rows)
    raise ValueError(f"unknown model kind {kind!r}; use 'linear' or 'forest'")


def holdout(rows: DataFrame, kind: str = "linear", seed: int = 42) -> DataFrame:
    """Train ``kind`` on the training side of a seeded 80/20 split; metrics on the test side."""
    split = stored_split(rows, seed)
    model = _fit_kind(kind, split.where("is_train"))
    return _evaluate(model, split.where(~F.col("is_train")), kind)


# --- jobs over the source tables -------------------------------------------


def drop_incomplete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature rows with no null in any of the eleven columns."""
    return training_rows(spark, tables_dir).select(*FEATURE_COLUMNS)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input of every complete feature row: the two features and the label."""
    return M.assembled(training_rows(spark, tables_dir))


def sample_fraction(spark: SparkSession, tables_dir: str, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """A reproducible random 5% of the complete feature rows."""
    return S.sample_fraction(training_rows(spark, tables_dir), fraction, seed)


def sample_exact_n(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly min(n, N) complete feature rows drawn without replacement."""
    return S.sample_n(training_rows(spark, tables_dir), n, seed, store=f"{run_dir(spark, 'sample')}/rows")


def split_train_test(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Complete feature rows with a reproducible ~80/20 ``is_train`` flag."""
    return S.split_train_test(training_rows(spark, tables_dir), (0.8, 0.2), seed)


def split_exact(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Complete feature rows with ``is_test`` set on exactly ceil(test_size * N) of them."""
    return S.split_exact(training_rows(spark, tables_dir), test_size, seed)


def fit_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coefficients and intercept of the elastic net over all complete rows."""
    fit = M.linear_fit(M.fit_linear(training_rows(spark, tables_dir)))
    return M.coefficients_frame(spark, fit).select("coef_avg", "coef_median", "intercept")


def training_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elastic net's coefficients, intercept, iterations and training RMSE and R-squared."""
    rows = stored_training_rows(spark, tables_dir)
    model = M.fit_linear(rows)
    return M.training_report(spark, model, rows)


def objective_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The elastic-net optimizer's objective value after each iteration."""
    return M.objective_history_frame(spark, M.fit_linear(training_rows(spark, tables_dir)))


def training_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prediction and residual of every complete row under the elastic net fitted on all of them."""
    rows = stored_training_rows(spark, tables_dir)
    scored = M.score(M.fit_linear(rows), rows.select("Symbol", "Date", *MODEL_COLUMNS))
    return scored.select("Symbol", "Date", LABEL, "prediction", (F.col(LABEL) - F.col("prediction")).alias("residual"))


def fit_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100-tree forest trained on all complete rows and its prediction for each of them."""
    rows = stored_training_rows(spark, tables_dir)
    scored = M.score(M.fit_forest(rows), rows.select("Symbol", "Date", *MODEL_COLUMNS))
    return scored.select("Symbol", "Date", LABEL, "prediction")


def holdout_evaluation(spark: SparkSession, tables_dir: str, model: str = "linear", seed: int = 42) -> DataFrame:
    """MAE, RMSE and R-squared of one model kind on the held-out fifth of the rows."""
    return holdout(training_rows(spark, tables_dir), model, seed)


def compare_models(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Both model kinds trained on one split and judged on the very same test rows."""
    split = stored_split(training_rows(spark, tables_dir), seed)
    train, test = split.where("is_train"), split.where(~F.col("is_train"))
    return _evaluate(M.fit_linear(train), test, "linear").unionByName(_evaluate(M.fit_forest(train), test, "forest"))


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the elastic net, save it with its report, load it back and score every row with it."""
    rows = stored_training_rows(spark, tables_dir)
    model = M.fit_linear(rows)
    path = M.save_model(model, run_dir(spark, "models"), M.LINEAR_KIND, M.training_report(spark, model, rows))
    loaded = M.load_model(path)
    return M.score(loaded, rows.select("Symbol", "Date", *MODEL_COLUMNS)).select("Symbol", "Date", LABEL, "prediction")


def forest_sample_evaluation(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    """Forest trained on 4/5 of a random n-row sample; held-out metrics on the other fifth."""
    rows = complete_rows(features_frame(spark, tables_dir), MODEL_COLUMNS)
    # The sample holds at most n rows; storing it cuts the lineage back to the
    # raw lines before it is split, fitted and scored.
    sample = S.sample_n(rows.select(*MODEL_COLUMNS), n, seed, store=f"{run_dir(spark, 'forest-sample')}/rows")
    split = materialize(spark, S.split_exact(sample, 0.2, 42), "forest-sample-split")
    train, test = split.where(~F.col("is_test")), split.where("is_test")
    model = M.fit_forest(train)
    report = _evaluate(model, test, "forest").select(
        F.lit(train.count()).cast("long").alias("train_rows"), F.col("rows").alias("test_rows"), "mae", "rmse", "r2"
    )
    M.save_model(model, run_dir(spark, "models"), M.FOREST_KIND, report)
    return report


def train_volume_model(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Raw files to a saved elastic-net model and its training report.

    Ingest and feature jobs store their tables; the complete rows of the stored
    feature table are split 80/20, the model is fitted on the training side,
    saved with its report, and the test rows are scored beside it.
    """
    features = spark.read.parquet(stored_feature_table(spark, tables_dir))
    split = materialize(spark, S.split_train_test(complete_rows(features), seed=seed), "training-split")
    train, test = split.where("is_train"), split.where(~F.col("is_train"))
    model = M.fit_linear(train)
    report = M.training_report(spark, model, train)
    test_rows = test.count()
    report = report.select(
        "coef_avg",
        "coef_median",
        "intercept",
        "rmse",
        "r2",
        "iterations",
        F.col("rows").alias("train_rows"),
        F.lit(test_rows).cast("long").alias("test_rows"),
    )
    path = M.save_model(model, run_dir(spark, "models"), M.LINEAR_KIND, report)
    M.score(model, test.select("Symbol", "Date", *MODEL_COLUMNS)).write.parquet(f"{path}-test-predictions")
    return spark.read.parquet(f"{path}-report")


def retrain_volume_models(
    spark: SparkSession, tables_dir: str, seed: int = 42, fraction: float | None = None, feature_table: str | None = None
) -> DataFrame:
    """Both models retrained from the stored feature table, with training and held-out errors.

    Each model gets its own seeded 80/20 split; ``fraction`` optionally samples
    the complete rows first. ``feature_table`` is the path of a stored feature
    table to train from; without it one is built from the raw lines. Both models are saved in the same format.
    """
    features = spark.read.parquet(feature_table or stored_feature_table(spark, tables_dir))
    rows = complete_rows(features)
    if fraction is not None:
        rows = S.sample_fraction(rows, fraction, seed)
    models_dir = run_dir(spark, "models")
    reports = []
    for offset, (name, kind) in enumerate((("linear", M.LINEAR_KIND), ("forest", M.FOREST_KIND))):
        split = stored_split(rows, seed + offset)
        train, test = split.where("is_train"), split.where(~F.col("is_train"))
        model = _fit_kind(name, train)
        report = _evaluate(model, train, name, "training").unionByName(_evaluate(model, test, name, "held_out"))
        path = M.save_model(model, models_dir, kind, report)
        reports.append(spark.read.parquet(f"{path}-report"))
    return reports[0].unionByName(reports[1])

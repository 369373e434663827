"""Calendar-day rolling features of a daily price panel.

The frame of a row holds every row of the same symbol dated from
``days - 1`` calendar days before its date through its date, both ends
included; repeated rows count and rows with a null date share one frame per
symbol.

Scale design
------------
A naive ``Window.partitionBy(symbol)`` puts a whole symbol history -- and
every repeated copy of its lines -- into one task. Instead:

1. The rows are pre-aggregated to one row per (symbol, date, adjusted close)
   carrying the volume sum, the volume count and the row count. Map-side
   partial aggregation collapses repeated lines before the shuffle, so a hot
   group of copies costs one row.
2. The window runs over these small rows, partitioned by symbol *and* a
   calendar bucket. The last ``days - 1`` days of each bucket are copied into
   the next bucket as context, so a long or hot history is spread over many
   tasks while every frame still sees all its days.
3. The exact median uses Spark's ``percentile`` with the row count as
   frequency, so repeats weigh correctly without expanding them.
4. The features are joined back to the rows on (symbol, date, adjusted close)
   with null-safe keys; adaptive execution splits a skewed join key.

Tables with one row per (symbol, date) skip steps 1 and 4.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.arrays import array_median

FRAME_DAYS = 30
# Calendar bucket of the window partitioning, in days.
BUCKET_DAYS = 366


def day_number(date: Column | str) -> Column:
    """Days since 1970-01-01 of a date column; independent of the session time zone."""
    return F.unix_date(F.col(date) if isinstance(date, str) else date)


def trailing_days(key: str, order: Column, days: int = FRAME_DAYS, extra_keys: tuple[str, ...] = ()) -> Window:
    """The frame of the current day and the ``days - 1`` calendar days before it."""
    return Window.partitionBy(key, *extra_keys).orderBy(order).rangeBetween(-(days - 1), 0)


def _with_buckets(df: DataFrame, dn: Column, days: int, bucket_days: int) -> DataFrame:
    """Add ``_bucket`` (own bucket) and ``_part`` (bucket it is computed in); context rows repeat."""
    own = F.floor(dn / F.lit(bucket_days))
    near_end = F.pmod(dn, F.lit(bucket_days)) >= F.lit(bucket_days - (days - 1))
    parts = F.when(near_end, F.array(own, own + 1)).otherwise(F.array(own))
    return df.withColumn("_bucket", own).withColumn("_part", F.explode(parts))


def _rolling_over(
    df: DataFrame,
    key: str,
    date: str,
    aggs: dict[str, Callable[[Window], Column]],
    days: int,
    bucket_days: int,
) -> DataFrame:
    """Evaluate window expressions ``aggs`` (functions of the window) over bucketed
    calendar frames, dropping the context rows."""
    dn = day_number(date)
    staged = _with_buckets(df.withColumn("_dn", dn), F.col("_dn"), days, bucket_days)
    w = trailing_days(key, F.col("_dn"), days, extra_keys=("_part",))
    out = staged.select("*", *[make(w).alias(name) for name, make in aggs.items()])
    own_rows = F.col("_dn").isNull() | (F.col("_part") == F.col("_bucket"))
    return out.where(own_rows).drop("_dn", "_bucket", "_part")


def _feature_aggs(vol_sum: str, vol_n: str, price: str, weight: str | None) -> dict[str, Callable[[Window], Column]]:
    freq = F.col(weight) if weight else F.lit(1)
    return {
        "vol_moving_avg": lambda w: F.try_divide(F.sum(vol_sum).over(w), F.sum(vol_n).over(w)),
        "adj_close_rolling_med": lambda w: F.percentile(F.col(price), 0.5, freq).over(w),
    }


def add_earlier_median(
    df: DataFrame, value: str, name: str, key: str = "Symbol", date: str = "Date", days: int = FRAME_DAYS, bucket_days: int = BUCKET_DAYS
) -> DataFrame:
    """Add as ``name`` the exact median of ``value`` over the ``days - 1`` calendar days before a row's own; null if they have none.

    ``df`` has one row per (key, date).
    """
    earlier = Window.partitionBy(key, "_part").orderBy("_dn").rangeBetween(-(days - 1), -1)
    return _rolling_over(df, key, date, {name: lambda _: F.percentile(value, 0.5).over(earlier)}, days, bucket_days)


def add_rolling_features(
    df: DataFrame,
    key: str = "Symbol",
    date: str = "Date",
    volume: str = "Volume",
    price: str = "Adj_Close",
    days: int = FRAME_DAYS,
    unique_key: bool = False,
    bucket_days: int = BUCKET_DAYS,
    reached_by: str | None = None,
) -> DataFrame:
    """Add ``vol_moving_avg`` and ``adj_close_rolling_med`` to every row.

    ``vol_moving_avg`` is the mean of the non-null volumes of the frame and
    ``adj_close_rolling_med`` the exact median of its non-null adjusted closes
    (mean of the two middle values for an even count); each is null when the
    frame has no value. With ``unique_key=True`` the caller promises one row
    per (key, date), and the window runs on the rows directly. There,
    ``reached_by`` names a column; ``reached`` then tells whether the frame has a
    value in it.
    """
    if unique_key:
        staged = df.withColumn("_vs", F.col(volume).cast("double")).withColumn(
            "_vn", F.col(volume).isNotNull().cast("long")
        )
        aggs = _feature_aggs("_vs", "_vn", price, None)
        if reached_by:
            aggs["reached"] = lambda w: F.count(reached_by).over(w) > 0
        out = _rolling_over(staged, key, date, aggs, days, bucket_days)
        return out.drop("_vs", "_vn")

    cells = df.groupBy(key, date, price).agg(
        F.sum(F.col(volume).cast("double")).alias("_vs"),
        F.count(volume).alias("_vn"),
        F.count(F.lit(1)).alias("_n"),
    )
    feats = _rolling_over(cells, key, date, _feature_aggs("_vs", "_vn", price, "_n"), days, bucket_days)
    feats = feats.select(
        F.col(key).alias("_k"),
        F.col(date).alias("_d"),
        F.col(price).alias("_p"),
        "vol_moving_avg",
        "adj_close_rolling_med",
    )
    cond = (
        (df[key] == feats["_k"]) & df[date].eqNullSafe(feats["_d"]) & df[price].eqNullSafe(feats["_p"])
    )
    return df.join(feats, cond, "left").drop("_k", "_d", "_p")


def _sorted_histogram(price: str, weight: str, w: Window) -> Column:
    """The frame's non-null values with their counts, as structs (v, n) sorted by value."""
    cell = F.when(F.col(price).isNotNull(), F.struct(F.col(price).alias("v"), F.col(weight).alias("n")))
    return F.array_sort(F.collect_list(cell).over(w))


def add_rolling_price_list(
    df: DataFrame,
    key: str = "Symbol",
    date: str = "Date",
    price: str = "Adj_Close",
    days: int = FRAME_DAYS,
    bucket_days: int = BUCKET_DAYS,
) -> DataFrame:
    """Add ``adj_close_list`` (the frame's non-null adjusted closes, ascending,
    repeats kept) and ``list_median`` (its median; null for an empty list)."""
    cells = df.groupBy(key, date, price).agg(F.count(F.lit(1)).alias("_n"))
    aggs = {"_hist": lambda w: _sorted_histogram(price, "_n", w)}
    feats = _rolling_over(cells, key, date, aggs, days, bucket_days)
    expanded = F.flatten(F.transform(F.col("_hist"), lambda e: F.array_repeat(e["v"], e["n"].cast("int"))))
    feats = feats.select(
        F.col(key).alias("_k"),
        F.col(date).alias("_d"),
        F.col(price).alias("_p"),
        expanded.alias("adj_close_list"),
    ).withColumn("list_median", array_median("adj_close_list"))
    cond = (df[key] == feats["_k"]) & df[date].eqNullSafe(feats["_d"]) & df[price].eqNullSafe(feats["_p"])
    return df.join(feats, cond, "left").drop("_k", "_d", "_p")


def lower_median_from_histogram(hist: Column) -> Column:
    """x(ceil(n / 2)) of a sorted (value, count) histogram holding n values; null if empty.

    A value that is certainly one of the frame's values with a rank at the
    middle: the median without interpolation.
    """
    total = F.aggregate(hist, F.lit(0).cast("long"), lambda acc, e: acc + e["n"])
    rank = F.floor((total + 1) / 2)  # ceil(total / 2), 1-based
    start = F.struct(F.lit(0).cast("long").alias("c"), F.lit(None).cast("double").alias("v"))

    def step(acc: Column, e: Column) -> Column:
        upto = acc["c"] + e["n"]
        return F.struct(upto.alias("c"), F.coalesce(acc["v"], F.when(upto >= rank, e["v"].cast("double"))).alias("v"))

    return F.aggregate(hist, start, step, lambda acc: acc["v"])


def add_rolling_median_approx(
    df: DataFrame,
    key: str = "Symbol",
    date: str = "Date",
    price: str = "Adj_Close",
    days: int = FRAME_DAYS,
    bucket_days: int = BUCKET_DAYS,
) -> DataFrame:
    """Add ``adj_close_median_approx``: a frame value of middle rank, x(ceil(n/2)).

    It never interpolates, so it is always one of the frame's values; its rank
    is exactly the middle one, well inside the tolerance of an approximate
    median.
    """
    cells = df.groupBy(key, date, price).agg(F.count(F.lit(1)).alias("_n"))
    dated = _rolling_over(
        cells.where(F.col(date).isNotNull()), key, date, {"_hist": lambda w: _sorted_histogram(price, "_n", w)}, days, bucket_days
    ).select(key, date, price, lower_median_from_histogram(F.col("_hist")).alias("adj_close_median_approx"))
    # Rows without a date share one frame per symbol, so its median is found once.
    undated = cells.where(F.col(date).isNull())
    cell = F.when(F.col(price).isNotNull(), F.struct(F.col(price).alias("v"), F.col("_n").alias("n")))
    frames = undated.groupBy(key).agg(lower_median_from_histogram(F.array_sort(F.collect_list(cell))).alias("adj_close_median_approx"))
    feats = dated.unionByName(undated.join(frames, key).select(key, date, price, "adj_close_median_approx"))
    feats = feats.select(F.col(key).alias("_k"), F.col(date).alias("_d"), F.col(price).alias("_p"), "adj_close_median_approx")
    cond = (df[key] == feats["_k"]) & df[date].eqNullSafe(feats["_d"]) & df[price].eqNullSafe(feats["_p"])
    return df.join(feats, cond, "left").drop("_k", "_d", "_p")


def add_trailing_rows_average(
    df: DataFrame,
    key: str = "Symbol",
    order: str = "Date",
    value: str = "Volume",
    rows: int = FRAME_DAYS,
    out: str = "vol_avg_30_rows",
) -> DataFrame:
    """Mean of the non-null ``value`` over each row and the ``rows - 1`` rows before it.

    Expects one row per (key, order); gaps between dates do not matter. The
    table has at most one row per symbol and calendar day, so one symbol's
    window stays bounded by the number of days in its history.
    """
    w = Window.partitionBy(key).orderBy(order).rowsBetween(-(rows - 1), 0)
    return df.withColumn(out, F.avg(value).over(w))

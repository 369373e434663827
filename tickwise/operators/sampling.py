"""Reproducible row sampling and train/test splits.

Every row gets a pseudo-random key in [0, 1) from a hash of a salt, the seed,
the row's content and its copy number. The key depends only on the data, so
the result is the same whatever the partitioning, and each copy of a repeated
row gets its own key, so copies are drawn independently.

Copies are numbered without ever putting a group of copies into one task:
rows are first counted per content (combined map-side), and the counted rows
are expanded back into numbered copies in blocks that are spread over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Separate salts keep the operators independent of each other for one seed.
SALT_SAMPLE = "sample"
SALT_SPLIT = "split"
SALT_SAMPLE_N = "sample_n"
SALT_SPLIT_EXACT = "split_exact"

_MASK_53 = (1 << 53) - 1
_TWO_53 = float(1 << 53)
# Copies expanded per block; larger groups are spread over tasks block by block.
COPY_BLOCK = 1 << 16
# Number of key buckets used to rank rows for an exact split.
SPLIT_BUCKETS = 1 << 16


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with a value (not null, not NaN) in every one of ``columns`` (default: all)."""
    return df.na.drop(how="any", subset=list(columns) if columns else None)


def _uniform(salt: str, seed: int, cols: Sequence[str], copy: Column) -> Column:
    h = F.xxhash64(F.lit(salt), F.lit(seed), *[F.col(c) for c in cols], copy)
    return h.bitwiseAND(F.lit(_MASK_53)).cast("double") / F.lit(_TWO_53)


def numbered_copies(df: DataFrame, block: int = COPY_BLOCK) -> DataFrame:
    """Every row once, with ``_copy``: its number among the identical rows (1, 2, ...).

    Identical rows are counted with a map-side combined aggregate; groups
    larger than ``block`` are expanded block by block after a shuffle, so no
    task holds a whole hot group.
    """
    cols = df.columns
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    small = counted.where(F.col("_c") <= block).select(
        *cols, F.explode(F.sequence(F.lit(1).cast("long"), F.col("_c"))).alias("_copy")
    )
    big = counted.where(F.col("_c") > block)
    blocks = big.select(
        *cols, "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_c") - 1) / block))).alias("_blk")
    ).repartition(*cols, "_blk")
    first = F.col("_blk") * block + 1
    last = F.least(F.col("_c"), (F.col("_blk") + 1) * block)
    spread = blocks.select(*cols, F.explode(F.sequence(first, last)).alias("_copy"))
    return small.unionByName(spread)


def with_random_key(df: DataFrame, salt: str, seed: int, name: str = "_key") -> DataFrame:
    """Numbered copies of ``df`` with a reproducible uniform key per copy."""
    cols = df.columns
    return numbered_copies(df).withColumn(name, _uniform(salt, seed, cols, F.col("_copy")))


def sample_fraction(df: DataFrame, fraction: float = 0.05, seed: int = 42) -> DataFrame:
    """Keep each row independently with chance ``fraction``."""
    cols = df.columns
    return with_random_key(df, SALT_SAMPLE, seed).where(F.col("_key") < F.lit(fraction)).select(*cols)


def split_train_test(
    df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 42, flag: str = "is_train"
) -> DataFrame:
    """Every row once with ``is_train``: true with chance weights[0] / sum(weights)."""
    cols = df.columns
    share = weights[0] / float(sum(weights))
    keyed = with_random_key(df, SALT_SPLIT, seed)
    return keyed.select(*cols, (F.col("_key") < F.lit(share)).alias(flag))


def _key_buckets(keyed: DataFrame) -> DataFrame:
    return keyed.withColumn("_b", F.least(F.floor(F.col("_key") * SPLIT_BUCKETS), F.lit(SPLIT_BUCKETS - 1)))


def _bucket_offsets(bucketed: DataFrame, bucket: str = "_b") -> DataFrame:
    """Per key bucket: rows before it (``_start``), through it (``_end``) and in all (``_total``).

    At most SPLIT_BUCKETS rows, a bounded table; the running sum runs in one
    task over that small table only.
    """
    counts = bucketed.groupBy(bucket).agg(F.count(F.lit(1)).alias("_bn"))
    ordered = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0)
    return counts.select(
        bucket,
        (F.sum("_bn").over(ordered) - F.col("_bn")).alias("_start"),
        F.sum("_bn").over(ordered).alias("_end"),
        F.sum("_bn").over(Window.partitionBy()).alias("_total"),
    )


def sample_n(df: DataFrame, n: int = 1000, seed: int = 42, store: str | None = None) -> DataFrame:
    """Exactly min(n, N) rows drawn without replacement, all rows equally likely.

    The rows with the n smallest keys. Keys are uniform, so one pass counts
    rows per key bucket (a bounded table) and finds the bucket holding the
    n-th smallest key; the final top-n then ranks only rows up to that bucket,
    about n rows, instead of gathering n rows from every partition.

    With ``store`` (a fresh folder) the keyed rows are persisted for the two
    passes and the sample is written there and returned as read back, so the
    input is computed once.
    """
    cols = df.columns
    bucketed = _key_buckets(with_random_key(df, SALT_SAMPLE_N, seed))
    if store is not None:
        bucketed = bucketed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cut = _bucket_offsets(bucketed).where(F.col("_end") >= F.lit(n)).agg(F.min("_b")).first()[0]
        candidates = bucketed if cut is None else bucketed.where(F.col("_b") <= F.lit(cut))
        sample = candidates.orderBy("_key", *cols, "_copy").limit(n).select(*cols)
        if store is None:
            return sample
        sample.write.parquet(store)
        return df.sparkSession.read.parquet(store)
    finally:
        if store is not None:
            bucketed.unpersist()


def split_exact(df: DataFrame, test_size: float = 0.2, seed: int = 42, flag: str = "is_test") -> DataFrame:
    """Every row once with ``is_test``: exactly ceil(test_size * N) rows are test rows.

    The test rows are those with the smallest keys. Keys are uniform, so the
    rows are bucketed by key; the small table of bucket counts gives each
    bucket's first rank. The one bucket that straddles the cut is bucketed
    again on the next 16 bits of its keys and ranked per fine bucket, so no
    task ranks more than about N / 2**32 rows.
    """
    cols = df.columns
    keyed = _key_buckets(with_random_key(df, SALT_SPLIT_EXACT, seed))
    offsets = _bucket_offsets(keyed).withColumn("_cut", F.ceil(F.col("_total") * F.lit(test_size)).cast("long"))
    # The offsets table has at most SPLIT_BUCKETS rows: a proven bound for the broadcast.
    placed = keyed.join(F.broadcast(offsets), "_b")
    decided = placed.where((F.col("_end") <= F.col("_cut")) | (F.col("_start") >= F.col("_cut"))).select(
        *cols, (F.col("_end") <= F.col("_cut")).alias(flag)
    )
    straddling = placed.where((F.col("_start") < F.col("_cut")) & (F.col("_end") > F.col("_cut")))
    # Keys are multiples of 2**-53, so scaling by powers of two is exact and the
    # fine bucket orders rows exactly as their keys do.
    fine_index = F.floor((F.col("_key") * F.lit(SPLIT_BUCKETS) - F.col("_b")) * F.lit(SPLIT_BUCKETS))
    fine = straddling.select(
        *cols, "_key", "_copy", "_start", "_cut", F.least(fine_index, F.lit(SPLIT_BUCKETS - 1)).alias("_f")
    )
    # At most SPLIT_BUCKETS rows again; each fine bucket is ranked in its own window partition.
    fine_offsets = _bucket_offsets(fine, "_f").select("_f", F.col("_start").alias("_fstart"))
    within = Window.partitionBy("_f").orderBy("_key", *cols, "_copy")
    rank = F.col("_start") + F.col("_fstart") + F.row_number().over(within)
    ranked = fine.join(F.broadcast(fine_offsets), "_f").select(*cols, (rank <= F.col("_cut")).alias(flag))
    return decided.unionByName(ranked)


def expected_test_rows(n_rows: int, test_size: float = 0.2) -> int:
    """ceil(test_size * n_rows): the exact number of test rows of :func:`split_exact`."""
    return int(math.ceil(test_size * n_rows))

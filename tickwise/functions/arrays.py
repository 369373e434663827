"""Array column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column | str) -> Column:
    """Median of the non-null elements of a numeric array; null for an empty array.

    The array is sorted JVM-side; an even count gives the mean of the two
    middle values.
    """
    arr = F.col(values) if isinstance(values, str) else values
    s = F.array_sort(F.filter(arr, lambda x: x.isNotNull()))
    n = F.size(s)
    lo = F.get(s, F.floor((n - 1) / 2).cast("int"))
    hi = F.get(s, F.floor(n / 2).cast("int"))
    return F.when(n > 0, (lo.cast("double") + hi.cast("double")) / 2)

"""tickwise: daily stock and ETF price series on Spark.

The library turns per-symbol price files into one typed price table, adds
calendar-day rolling features (30-day mean volume, exact rolling median of the
adjusted close), trains elastic-net and random-forest models of trading volume
with MLlib, and answers prediction requests in batch or as a stream.

Every function takes and returns DataFrames; nothing collects a table to the
driver.  Subpackages:

- ``functions``: column expressions (text parsing, paths, JSON bodies).
- ``sources``: readers and writers of tables, CSV folders and model folders.
- ``operators``: reusable DataFrame transformations (rolling windows,
  delivery merging, sampling, metrics, data-quality reports).
- ``plans``: end-to-end jobs built from the operators (ingest, features,
  training, request scoring).
- ``streaming``: Structured Streaming versions of ingest, features and scoring.
"""

__version__ = "0.1.0"

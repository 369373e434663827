"""Reference SQL of the jobs whose result plain SQL can state (DuckDB dialect).

Each constant is a complete statement over views named like the source tables
(``price_rows``, ``symbol_meta``, ``predict_requests``, ``model_registry``).
They restate the typing and windowing rules independently of the DataFrame
code and serve as test oracles; the jobs themselves never run them.
"""

from __future__ import annotations

_DECIMAL = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _trimmed(raw: str) -> str:
    return f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"


def _price(raw: str) -> str:
    """A finite decimal number, else null."""
    t = _trimmed(raw)
    return (
        f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _volume(raw: str) -> str:
    """A decimal number truncated toward zero into 64 bits, else null."""
    t = _trimmed(raw)
    return f"CASE WHEN regexp_full_match({t}, {_DECIMAL}) THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END"


def _date(raw: str) -> str:
    return f"CASE WHEN regexp_full_match({raw}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({raw} AS DATE) END"


_SYMBOL = r"regexp_extract(source_path, '([^/]*)\.csv$', 1)"
_RAW_PRICES = [("open", "Open"), ("high", "High"), ("low", "Low"), ("close", "Close"), ("adj_close", "Adj_Close")]

# Typed raw lines: symbol from the file name, ISO dates, finite decimal prices,
# volumes truncated toward zero.
TYPED_LINES_CTE = f"""
typed_lines AS (
  SELECT source_path, split_part(source_path, '/', 1) AS folder, {_SYMBOL} AS Symbol, {_date("date")} AS Date,
         {", ".join(f"{_price(raw)} AS {name}" for raw, name in _RAW_PRICES)},
         {_volume("volume")} AS Volume, file_mtime
  FROM price_rows
)"""

PRICE_TABLE_CTE = """
price_table AS (
  SELECT t.Symbol, m.security_name AS Security_Name, t.Date, t.Open, t.High, t.Low, t.Close, t.Adj_Close, t.Volume
  FROM typed_lines t LEFT JOIN symbol_meta m ON m.symbol = t.Symbol
)"""

FEATURE_TABLE_CTE = """
feature_table AS (
  SELECT *, avg(Volume) OVER w AS vol_moving_avg, median(Adj_Close) OVER w AS adj_close_rolling_med
  FROM price_table
  WINDOW w AS (PARTITION BY Symbol ORDER BY Date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
)"""

MERGED_PRICES_CTE = """
merged_prices AS (
  SELECT Symbol, Date,
         arg_max(Volume, file_mtime) AS Volume, arg_max(Adj_Close, file_mtime) AS Adj_Close,
         max(file_mtime) AS delivered_at
  FROM typed_lines WHERE Date IS NOT NULL GROUP BY Symbol, Date
)"""

SERVING_MODEL_CTE = """
serving_model AS (
  SELECT model_id, model_name, created_at, coefficients, intercept
  FROM model_registry ORDER BY created_at DESC, model_id DESC LIMIT 1
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


CAST_PRICE_FIELDS_SQL = _with(TYPED_LINES_CTE) + """
SELECT source_path, Symbol, Date, Open, High, Low, Close, Adj_Close, Volume, file_mtime FROM typed_lines"""

PRICE_TABLE_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE) + "SELECT * FROM price_table"

FEATURE_TABLE_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE, FEATURE_TABLE_CTE) + "SELECT * FROM feature_table"

FEATURES_FOR_2020_SQL = (
    _with(TYPED_LINES_CTE, PRICE_TABLE_CTE, FEATURE_TABLE_CTE)
    + "SELECT * FROM feature_table WHERE Date BETWEEN DATE '2020-01-01' AND DATE '2020-12-31'"
)

COMPLETE_FEATURE_ROWS_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE, FEATURE_TABLE_CTE) + """
SELECT * FROM feature_table
WHERE Symbol IS NOT NULL AND Security_Name IS NOT NULL AND Date IS NOT NULL AND Open IS NOT NULL
  AND High IS NOT NULL AND Low IS NOT NULL AND Close IS NOT NULL AND Adj_Close IS NOT NULL
  AND Volume IS NOT NULL AND vol_moving_avg IS NOT NULL AND adj_close_rolling_med IS NOT NULL"""

TABLE_SHAPE_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE) + "SELECT count(*) AS rows, 9 AS columns FROM price_table"

PREVIEW_ROWS_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE) + """
SELECT * FROM price_table
ORDER BY Symbol COLLATE "C" NULLS LAST, Security_Name COLLATE "C" NULLS LAST, Date NULLS LAST, Open NULLS LAST,
         High NULLS LAST, Low NULLS LAST, Close NULLS LAST, Adj_Close NULLS LAST, Volume NULLS LAST
LIMIT 20"""

SOURCE_FILE_COUNTS_SQL = """
SELECT split_part(source_path, '/', 1) AS folder, count(DISTINCT source_path) AS files
FROM price_rows GROUP BY 1"""

SYMBOL_FROM_PATH_SQL = r"""
SELECT DISTINCT source_path, split_part(source_path, '/', 1) AS folder,
       regexp_extract(source_path, '([^/]*)\.csv$', 1) AS Symbol
FROM price_rows"""

PARSE_VOLUME_TEXT_SQL = f"""
SELECT volume AS volume_text, {_volume("volume")} AS Volume
FROM (SELECT DISTINCT volume FROM price_rows WHERE volume IS NOT NULL)"""

SCAN_SYMBOL_METADATA_SQL = "SELECT symbol AS Symbol, security_name AS Security_Name FROM symbol_meta"

SYMBOLS_WITHOUT_NAMES_SQL = r"""
SELECT regexp_extract(source_path, '([^/]*)\.csv$', 1) AS Symbol, count(*) AS rows
FROM price_rows
WHERE regexp_extract(source_path, '([^/]*)\.csv$', 1) NOT IN (SELECT symbol FROM symbol_meta)
GROUP BY 1"""

DUPLICATE_METADATA_SYMBOLS_SQL = """
SELECT symbol, count(*) AS listings, count(DISTINCT security_name) AS names
FROM symbol_meta GROUP BY symbol HAVING count(*) >= 2"""

SYMBOLS_IN_BOTH_FOLDERS_SQL = r"""
SELECT regexp_extract(source_path, '([^/]*)\.csv$', 1) AS Symbol,
       count(*) FILTER (WHERE split_part(source_path, '/', 1) = 'etfs') AS etf_rows,
       count(*) FILTER (WHERE split_part(source_path, '/', 1) = 'stocks') AS stock_rows
FROM price_rows GROUP BY 1 HAVING etf_rows > 0 AND stock_rows > 0"""

DUPLICATE_PRICE_KEYS_SQL = _with(TYPED_LINES_CTE) + """
SELECT Symbol, Date, count(*) AS rows, count(DISTINCT source_path) AS files,
       count(DISTINCT (Open, High, Low, Close, Adj_Close, Volume)) AS versions
FROM typed_lines WHERE Date IS NOT NULL GROUP BY Symbol, Date HAVING count(*) >= 2"""

_BAD_FIELDS = ", ".join(
    [f"CASE WHEN {_date('date')} IS NULL THEN 'date' END"]
    + [f"CASE WHEN {_price(raw)} IS NULL THEN '{raw}' END" for raw, _ in _RAW_PRICES]
    + [f"CASE WHEN {_volume('volume')} IS NULL THEN 'volume' END"]
)

VALIDATE_PRICE_ROWS_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([{_BAD_FIELDS}], lambda x: x IS NOT NULL) AS bad_fields FROM price_rows
) WHERE len(bad_fields) > 0"""

VOLUME_MOVING_AVG_ROWS_SQL = _with(TYPED_LINES_CTE, MERGED_PRICES_CTE) + """
SELECT Symbol, Date, Volume,
       avg(Volume) OVER (PARTITION BY Symbol ORDER BY Date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS vol_avg_30_rows
FROM merged_prices"""

LATEST_SYMBOL_FEATURES_SQL = _with(TYPED_LINES_CTE, MERGED_PRICES_CTE) + """
, f AS (
  SELECT Symbol, Date, Volume, avg(Volume) OVER w AS vol_moving_avg, median(Adj_Close) OVER w AS adj_close_rolling_med
  FROM merged_prices
  WINDOW w AS (PARTITION BY Symbol ORDER BY Date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
)
SELECT Symbol, Date, Volume, vol_moving_avg, adj_close_rolling_med FROM f
QUALIFY row_number() OVER (PARTITION BY Symbol ORDER BY Date DESC) = 1"""

SELECT_SERVING_MODEL_SQL = _with(SERVING_MODEL_CTE) + "SELECT * FROM serving_model"

SCORE_FEATURES_TABLE_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE, FEATURE_TABLE_CTE, SERVING_MODEL_CTE) + """
SELECT f.Symbol, f.Date, f.Volume,
       m.intercept + m.coefficients[1] * f.vol_moving_avg + m.coefficients[2] * f.adj_close_rolling_med AS prediction
FROM feature_table f, serving_model m
WHERE f.vol_moving_avg IS NOT NULL AND f.adj_close_rolling_med IS NOT NULL"""

REGISTRY_MODEL_METRICS_SQL = (
    "WITH complete AS (" + COMPLETE_FEATURE_ROWS_SQL + "), " + SERVING_MODEL_CTE.strip() + """,
e AS (
  SELECT Volume AS y,
         Volume - (m.intercept + m.coefficients[1] * vol_moving_avg + m.coefficients[2] * adj_close_rolling_med) AS e
  FROM complete, serving_model m
)
SELECT count(*) AS rows, avg(abs(e)) AS mae, avg(e * e) AS mse, sqrt(avg(e * e)) AS rmse,
       1 - avg(e * e) / nullif(var_pop(y), 0) AS r2
FROM e"""
)

# The elastic net of Volume on the two features over the complete feature rows,
# as the fixed point of coordinate descent on the standardized problem:
# b_j = soft(r_j - rho * b_k, L * 0.8) / (1 + L * 0.2) with L = 0.3 / sd(Volume).
ELASTIC_NET_SQL = (
    "WITH RECURSIVE complete AS (" + COMPLETE_FEATURE_ROWS_SQL + """),
m AS (
  SELECT avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my,
         stddev_pop(x1) AS s1, stddev_pop(x2) AS s2, stddev_pop(y) AS sy,
         corr(x1, y) AS r1, corr(x2, y) AS r2, corr(x1, x2) AS rho,
         0.3 * 0.8 / stddev_pop(y) AS l1, 0.3 * 0.2 / stddev_pop(y) AS l2
  FROM (SELECT vol_moving_avg AS x1, adj_close_rolling_med AS x2, CAST(Volume AS DOUBLE) AS y FROM complete)
),
it(i, b1, b2) AS (
  SELECT 0, 0::DOUBLE, 0::DOUBLE
  UNION ALL
  SELECT i + 1,
         sign(r1 - rho * b2) * greatest(abs(r1 - rho * b2) - l1, 0) / (1 + l2),
         sign(r2 - rho * b1) * greatest(abs(r2 - rho * b1) - l1, 0) / (1 + l2)
  FROM it, m WHERE i < 200
)
SELECT b1 * sy / s1 + 0.0 AS coef_avg, b2 * sy / s2 + 0.0 AS coef_median,
       my - b1 * sy / s1 * m1 - b2 * sy / s2 * m2 AS intercept
FROM it, m WHERE i = 200"""
)

ROLLING_PRICE_LIST_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE) + """
SELECT Symbol, Date, Adj_Close,
       list_sort(list_filter(list(Adj_Close) OVER w, lambda x: x IS NOT NULL)) AS adj_close_list,
       median(Adj_Close) OVER w AS list_median
FROM price_table
WINDOW w AS (PARTITION BY Symbol ORDER BY Date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

SCORE_LATEST_FEATURES_SQL = (
    "WITH latest AS (" + LATEST_SYMBOL_FEATURES_SQL + "), " + SERVING_MODEL_CTE.strip() + """
SELECT l.Symbol, l.Date,
       TRY_CAST(trunc(m.intercept + m.coefficients[1] * l.vol_moving_avg + m.coefficients[2] * l.adj_close_rolling_med)
                AS BIGINT) AS predicted_volume
FROM latest l, serving_model m"""
)

NARROW_PRICE_TABLE_SQL = f"""
SELECT {_SYMBOL} AS Symbol, m.security_name AS Security_Name, date AS Date,
       {", ".join(
           f"CASE WHEN regexp_full_match({_trimmed(raw)}, {_DECIMAL}) "
           f"OR regexp_full_match(lower({_trimmed(raw)}), '[+-]?(inf|infinity)|nan') "
           f"THEN TRY_CAST({_trimmed(raw)} AS FLOAT) END AS {name}"
           for raw, name in _RAW_PRICES
       )},
       CASE WHEN regexp_full_match({_trimmed("volume")}, '[+-]?[0-9]+(\\.[0-9]*)?')
            THEN TRY_CAST(regexp_extract({_trimmed("volume")}, '^([+-]?[0-9]+)', 1) AS INTEGER) END AS Volume
FROM price_rows LEFT JOIN symbol_meta m ON m.symbol = {_SYMBOL}"""

SQL_TABLE_ROWS_SQL = _with(TYPED_LINES_CTE) + """
, tagged AS (
  SELECT CASE folder WHEN 'etfs' THEN 'etf_data' WHEN 'stocks' THEN 'stock_data' END AS table_name, *
  FROM typed_lines WHERE Date IS NOT NULL
), latest AS (
  SELECT table_name, Symbol, Date,
         arg_max(Open, file_mtime) AS Open, arg_max(High, file_mtime) AS High, arg_max(Low, file_mtime) AS Low,
         arg_max(Close, file_mtime) AS Close, arg_max(Adj_Close, file_mtime) AS Adj_Close,
         arg_max(Volume, file_mtime) AS Volume
  FROM tagged WHERE table_name IS NOT NULL GROUP BY table_name, Symbol, Date
), names AS (
  SELECT symbol, min(security_name) AS Security_Name FROM symbol_meta GROUP BY symbol
)
SELECT l.table_name, l.Symbol, n.Security_Name, l.Date, l.Open, l.High, l.Low, l.Close, l.Adj_Close, l.Volume
FROM latest l LEFT JOIN names n ON n.symbol = l.Symbol"""

SYMBOL_HISTORY_COVERAGE_SQL = _with(TYPED_LINES_CTE) + """
, days AS (SELECT DISTINCT Symbol, Date FROM typed_lines WHERE Date IS NOT NULL)
SELECT Symbol, min(Date) AS first_day, max(Date) AS last_day, count(*) AS days, max(gap) AS longest_gap_days
FROM (SELECT Symbol, Date, date_diff('day', lag(Date) OVER (PARTITION BY Symbol ORDER BY Date), Date) AS gap FROM days)
GROUP BY Symbol"""

PRICE_CORRECTIONS_SQL = _with(TYPED_LINES_CTE) + """
SELECT Symbol, Date, min(file_mtime) AS first_delivered, max(file_mtime) AS last_delivered,
       arg_min(Close, file_mtime) AS old_close, arg_max(Close, file_mtime) AS new_close,
       arg_min(Volume, file_mtime) AS old_volume, arg_max(Volume, file_mtime) AS new_volume
FROM typed_lines WHERE Date IS NOT NULL
GROUP BY Symbol, Date
HAVING count(DISTINCT file_mtime) >= 2 AND count(DISTINCT (Open, High, Low, Close, Adj_Close, Volume)) >= 2"""

MERGED_PRICE_TABLE_SQL = _with(TYPED_LINES_CTE) + """
SELECT Symbol, Date,
       arg_max(Open, file_mtime) AS Open, arg_max(High, file_mtime) AS High, arg_max(Low, file_mtime) AS Low,
       arg_max(Close, file_mtime) AS Close, arg_max(Adj_Close, file_mtime) AS Adj_Close,
       arg_max(Volume, file_mtime) AS Volume, max(file_mtime) AS delivered_at
FROM typed_lines WHERE Date IS NOT NULL GROUP BY Symbol, Date"""

ASSEMBLED_FEATURES_SQL = (
    "WITH complete AS (" + COMPLETE_FEATURE_ROWS_SQL + ")\n"
    "SELECT [vol_moving_avg, adj_close_rolling_med] AS features, Volume FROM complete"
)

ROLLING_MEDIAN_APPROX_SQL = _with(TYPED_LINES_CTE, PRICE_TABLE_CTE) + """
SELECT Symbol, Date, Adj_Close, quantile_disc(Adj_Close, 0.5) OVER w AS adj_close_median_approx
FROM price_table
WINDOW w AS (PARTITION BY Symbol ORDER BY Date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)"""

REGISTRY_MODEL_RANKING_SQL = (
    "WITH complete AS (" + COMPLETE_FEATURE_ROWS_SQL + """),
e AS (
  SELECT r.model_id, r.model_name, c.Volume AS y,
         c.Volume - (r.intercept + r.coefficients[1] * c.vol_moving_avg + r.coefficients[2] * c.adj_close_rolling_med) AS e
  FROM complete c, model_registry r
),
m AS (
  SELECT model_id, model_name, count(*) AS rows, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse,
         1 - avg(e * e) / nullif(var_pop(y), 0) AS r2
  FROM e GROUP BY model_id, model_name
)
SELECT *, rank() OVER (ORDER BY rmse, model_id) AS rank FROM m"""
)

_VALUES = "Open, High, Low, Close, Adj_Close, Volume"

# Lines without an unreadable field.
CLEAN_LINES_CTE = f"""
clean_lines AS (
  SELECT Symbol, Date, {_VALUES}, file_mtime FROM typed_lines
  WHERE {" AND ".join(f"{c} IS NOT NULL" for c in ["Date", *_VALUES.split(", ")])}
)"""

_GREATEST_FIRST = ", ".join(f"{c} DESC" for c in _VALUES.split(", "))

UNUSUAL_VOLUME_DAYS_SQL = _with(TYPED_LINES_CTE, CLEAN_LINES_CTE) + f"""
, prices AS (
  SELECT Symbol, Date, Volume FROM clean_lines
  QUALIFY row_number() OVER (PARTITION BY Symbol, Date ORDER BY file_mtime DESC, {_GREATEST_FIRST}) = 1
),
usual AS (
  SELECT *, median(Volume) OVER (
    PARTITION BY Symbol ORDER BY Date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
  ) AS usual_volume
  FROM prices
),
rated AS (SELECT *, Volume / usual_volume AS ratio FROM usual WHERE usual_volume > 0),
market AS (SELECT Date, median(ratio) AS market_ratio FROM rated GROUP BY Date)
SELECT r.Symbol, r.Date, r.Volume, r.usual_volume, m.market_ratio, r.ratio / m.market_ratio AS excess
FROM rated r JOIN market m ON m.Date = r.Date
WHERE m.market_ratio > 0 AND r.ratio / m.market_ratio >= 5"""

PRICE_TABLE_VERSIONS_SQL = _with(TYPED_LINES_CTE, CLEAN_LINES_CTE) + f"""
, observed AS (
  SELECT * FROM clean_lines
  QUALIFY row_number() OVER (PARTITION BY Symbol, Date, file_mtime ORDER BY {_GREATEST_FIRST}) = 1
),
compared AS (
  SELECT *, {", ".join(f"lag({c}) OVER w AS before_{c}" for c in _VALUES.split(", "))}
  FROM observed WINDOW w AS (PARTITION BY Symbol, Date ORDER BY file_mtime)
),
news AS (
  SELECT * FROM compared
  WHERE {" OR ".join(f"{c} IS DISTINCT FROM before_{c}" for c in _VALUES.split(", "))}
)
SELECT Symbol, Date, {_VALUES}, file_mtime AS valid_from,
       lead(file_mtime) OVER (PARTITION BY Symbol, Date ORDER BY file_mtime) AS valid_to
FROM news"""

"""Loading the price data into two relational tables, one per folder.

Rows of the ``etfs`` folder go to ``etf_data`` and rows of ``stocks`` to
``stock_data``, one row per (Symbol, Date): the latest delivery's values and
the least listed security name of the symbol. A rerun computes the same rows,
so replacing a table's contents with them is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.functions.text import folder_from_path
from tickwise.operators import deliveries as D
from tickwise.operators import prices as P
from tickwise.plans.ingest import raw_lines, symbol_directory
from tickwise.schemas import PRICE_COLUMNS

# Destination table of each price folder.
FOLDER_TABLES = {"etfs": "etf_data", "stocks": "stock_data"}


def sql_table_rows(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """The rows of both tables, tagged with ``table_name``; one row per (table_name, Symbol, Date)."""
    typed = P.type_price_lines(raw).withColumn("_folder", folder_from_path("source_path"))
    table = F.create_map(*[x for k, v in FOLDER_TABLES.items() for x in (F.lit(k), F.lit(v))])[F.col("_folder")]
    tagged = typed.withColumn("table_name", table).where(F.col("table_name").isNotNull())
    latest = D.latest_by_key(tagged.where(F.col("Date").isNotNull()), keys=("table_name", "Symbol", "Date"))
    # One name per symbol: the least non-null listed name (code-point order), so no row is repeated.
    names = meta.groupBy(F.col("symbol").alias("Symbol")).agg(F.min("security_name").alias("Security_Name"))
    return latest.join(names, "Symbol", "left").select("table_name", *PRICE_COLUMNS)


def write_sql_tables(rows: DataFrame, url: str, properties: dict[str, str], partitions: int = 8) -> None:
    """Replace the contents of both tables over JDBC, writing in parallel connections.

    ``truncate`` keeps an existing table definition (and its primary key on
    (Symbol, Date)) and replaces its rows, so a rerun never duplicates rows.
    A missing table is created by the writer.
    """
    for table in FOLDER_TABLES.values():
        part = rows.where(F.col("table_name") == table).drop("table_name")
        (
            part.repartition(partitions, "Symbol")
            .write.mode("overwrite")
            .option("truncate", "true")
            .option("numPartitions", partitions)
            .jdbc(url, table, properties=properties)
        )


def load_price_sql_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the two relational tables receive (the database write needs a JDBC URL)."""
    return sql_table_rows(raw_lines(spark, tables_dir, with_mtime=True), symbol_directory(spark, tables_dir))

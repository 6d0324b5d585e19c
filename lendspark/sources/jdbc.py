"""Relational databases over JDBC: bulk export of the lending tables and parallel id-range reads.

Writes go through Spark's JDBC writer: every task inserts its partition in
batches of ``batch_size`` rows over its own connection, and tables are
created with explicitly declared column types (money as DECIMAL, dates as
DATE, ids as BIGINT) instead of the dialect's defaults.  Reads split a table
into id-range slices, one query per task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendspark.schema import LOANS_SCHEMA
from lendspark.sources.portfolio import Portfolio, check_schema

# Column types the lending tables are created with in a relational database.
DATABASE_COLUMN_TYPES = {
    "customers": (
        "customer_id BIGINT, age INTEGER, monthly_income BIGINT, employment_type VARCHAR(64), "
        "city VARCHAR(1024), credit_score INTEGER"
    ),
    "loans": (
        "loan_id BIGINT, customer_id BIGINT, loan_category VARCHAR(64), loan_amount BIGINT, "
        "interest_rate DECIMAL(5,2), tenure_months INTEGER, disbursed_date DATE, emi_amount DECIMAL(12,2), "
        "loan_status VARCHAR(32)"
    ),
    "emi_payments": (
        "emi_id BIGINT, loan_id BIGINT, month_number INTEGER, due_date DATE, emi_amount DECIMAL(12,2), "
        "payment_status VARCHAR(32), paid_date DATE, days_late INTEGER, loaded_at TIMESTAMP"
    ),
}


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
    column_types: str | None = None,
) -> None:
    """Replace ``table`` with the rows of ``df``, inserting in batches from every task."""
    writer = df.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def count_in_database(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None) -> DataFrame:
    """One row, ``row_count``: the number of rows the database holds in ``table``."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT COUNT(*) AS ROW_COUNT FROM {table}")
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    df = reader.load()
    return df.select(F.col(df.columns[0]).cast("long").alias("row_count"))


def export_portfolio(
    spark: SparkSession,
    portfolio: Portfolio,
    url: str,
    properties: Mapping[str, str] | None = None,
    batch_size: int = 10_000,
) -> DataFrame:
    """Replace the three lending tables in the database, parents first; report rows counted in the database."""
    parts = []
    for name in ("customers", "loans", "emi_payments"):
        write_jdbc(portfolio.table(name), url, name, properties, batch_size, DATABASE_COLUMN_TYPES[name])
        parts.append(
            count_in_database(spark, url, name, properties).select(
                F.lit(name).alias("table_name"), F.col("row_count").alias("rows_in_database")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _scalar(spark: SparkSession, url: str, sql: str, properties: Mapping[str, str] | None):
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load().first()


def bounds_query(url: str, table: str, column: str) -> str:
    """The query for a column's least and greatest value, with the name quoted as the database does it."""
    mark = "`" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else '"'
    return f"SELECT MIN({mark}{column}{mark}) AS LO, MAX({mark}{column}{mark}) AS HI FROM {table}"


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str = "loans",
    properties: Mapping[str, str] | None = None,
    slices: int = 8,
    partition_column: str = "loan_id",
    schema=LOANS_SCHEMA,
) -> DataFrame:
    """Read ``table`` in ``slices`` parallel ranges of ``partition_column``, typed as declared.

    Bounds come from the table's own minimum and maximum (the column name is
    quoted as Spark's writer created it).  Spark leaves the
    first slice open below (NULL ids included) and the last open above, so
    every row is read exactly once however the ids are spread.
    """
    bounds = _scalar(spark, url, bounds_query(url, table, partition_column), properties)
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if bounds is not None and bounds[0] is not None and bounds[1] is not None and bounds[1] > bounds[0]:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(int(bounds[0])))
            .option("upperBound", str(int(bounds[1])))
            .option("numPartitions", str(slices))
        )
    df = reader.load()
    lowered = {c.lower(): c for c in df.columns}
    typed = df.select(*[F.col(lowered[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
    check_schema(typed.schema, schema, table)
    return typed

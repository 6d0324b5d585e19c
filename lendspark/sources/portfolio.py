"""Schema-checked reads of the lending tables, SQL views, and the portfolio store.

Tables are Parquet datasets named after the table under one location
(``<location>/customers.parquet`` and so on).  Every read is checked against the
declared schema: a missing column or a column of another type raises
:class:`SchemaMismatch` before any data is scanned; nothing is cast silently.
Opening a table looks at one file, as Spark does; ``check_files`` looks at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_type

from lendspark.schema import LENDING_TABLES, TABLE_SCHEMAS
from lendspark.session import ensure_checkpoint_dir
from lendspark.sources import versions


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def schema_problems(found: dict[str, T.DataType], expected: T.StructType) -> list[str]:
    """The declared columns that are missing or have another type."""
    problems = []
    for field in expected.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    return problems


def check_schema(actual: T.StructType, expected: T.StructType, table: str) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column exists with its declared type."""
    problems = schema_problems({f.name: f.dataType for f in actual.fields}, expected)
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def table_path(location: str, table: str) -> str:
    return f"{location.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, location: str, table: str) -> DataFrame:
    """Read one table under its declared schema, columns in declared order."""
    expected = TABLE_SCHEMAS[table]
    df = spark.read.parquet(table_path(location, table))
    check_schema(df.schema, expected, table)
    return df.select(*[f.name for f in expected.fields])


def footer_types(path: str) -> dict[str, T.DataType]:
    """Column types of one Parquet file, from its footer."""
    scheme, _, rest = path.partition(":")
    if scheme == "file" or not rest:
        store, place = fs.LocalFileSystem(), "/" + (rest or scheme).lstrip("/")
    else:
        store, place = fs.FileSystem.from_uri(path)
    with pq.ParquetFile(place, filesystem=store) as file:
        # Only the old 96-bit timestamps are moments in time without saying so.
        old = {file.schema.column(i).path for i in range(len(file.schema)) if file.schema.column(i).physical_type == "INT96"}
        return {
            field.name: T.TimestampType() if field.name in old else from_arrow_type(field.type, prefer_timestamp_ntz=True)
            for field in file.schema_arrow
        }


def check_files(spark: SparkSession, location: str, table: str) -> None:
    """Raise :class:`SchemaMismatch` if any file of a table departs from the declared schema.

    Spark lists the files, and its tasks read their footers alone.  The error
    names each problem once, with the number of files that have it and one of them.
    """
    expected = TABLE_SCHEMAS[table]

    def problems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(path, problem) for path in batch.column(0).to_pylist() for problem in schema_problems(footer_types(path), expected)]
            yield pa.RecordBatch.from_pydict({"path": [p for p, _ in found], "problem": [x for _, x in found]}, pa.schema({"path": pa.string(), "problem": pa.string()}))

    files = spark.read.format("binaryFile").load(table_path(location, table)).select("path")
    found = files.mapInArrow(problems, "path string, problem string").groupBy("problem").agg(F.count(F.lit(1)).alias("files"), F.min("path").alias("path"))
    rows = found.orderBy("problem").collect()
    if rows:
        raise SchemaMismatch(f"{table}: " + "; ".join(f"{row.problem} ({row.files} files, such as {row.path})" for row in rows))


@dataclass
class Portfolio:
    """The four tables of one snapshot of the book, as lazy DataFrames."""

    customers: DataFrame
    loans: DataFrame
    payments: DataFrame
    products: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, {"emi_payments": "payments", "loan_products": "products"}.get(name, name))


class StoredPortfolio(Portfolio):
    """A portfolio given as functions that open its tables, or as tables; each is opened when it is first asked for."""

    def __init__(self, *tables: DataFrame | Callable[[], DataFrame]):
        self._tables = dict(zip(("customers", "loans", "payments", "products"), tables, strict=True))

    def _open(self, name: str) -> DataFrame:
        table = self._tables[name]
        return table() if callable(table) else table

    customers = cached_property(lambda self: self._open("customers"))
    loans = cached_property(lambda self: self._open("loans"))
    payments = cached_property(lambda self: self._open("payments"))
    products = cached_property(lambda self: self._open("products"))


def load_portfolio(spark: SparkSession, location: str) -> Portfolio:
    """The four tables under ``location``; a report opens, with a schema check, only those it reads."""
    names = ("customers", "loans", "emi_payments", "loan_products")
    return StoredPortfolio(*[partial(read_table, spark, location, name) for name in names])


def read_report(spark: SparkSession, location: str) -> DataFrame:
    """``scan_report`` of the tables under ``location``, once every file of theirs has its declared schema."""
    for table in TABLE_SCHEMAS:
        check_files(spark, location, table)
    return scan_report(load_portfolio(spark, location))


def scan_report(portfolio: Portfolio, tables=("customers", "loans", "emi_payments", "loan_products")) -> DataFrame:
    """One row per table: ``table_name, row_count, column_count`` of the rows as stored."""
    parts = [
        portfolio.table(name).agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("row_count"),
            F.lit(len(portfolio.table(name).columns)).cast("int").alias("column_count"),
        )
        for name in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


READ_PORTFOLIO_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count, 6 AS column_count FROM customers
UNION ALL SELECT 'loans', COUNT(*), 9 FROM loans
UNION ALL SELECT 'emi_payments', COUNT(*), 9 FROM emi_payments
UNION ALL SELECT 'loan_products', COUNT(*), 7 FROM loan_products
"""


def register_views(spark: SparkSession, portfolio: Portfolio, tables=("customers", "loans", "emi_payments", "loan_products")) -> DataFrame:
    """Register each table as a temporary SQL view under its own name.

    Returns one row per view, ``view_name, row_count``, where the count is
    answered through SQL against the view.
    """
    parts = []
    for name in tables:
        portfolio.table(name).createOrReplaceTempView(name)
        parts.append(
            spark.sql(f"SELECT '{name}' AS view_name, COUNT(*) AS row_count FROM `{name}`")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SQL_VIEW_REGISTRATION_SQL = """
SELECT 'customers' AS view_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'loans', COUNT(*) FROM loans
UNION ALL SELECT 'emi_payments', COUNT(*) FROM emi_payments
UNION ALL SELECT 'loan_products', COUNT(*) FROM loan_products
"""


def store_root(spark: SparkSession) -> str:
    """Shared folder that holds the library's own tables and stream state.

    ``spark.lendspark.store`` names it explicitly; otherwise it lives under the
    cluster's shared checkpoint folder, so every executor can reach it.
    """
    configured = spark.conf.get("spark.lendspark.store", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/lendspark-store"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> str:
    """Create ``database`` if it is missing (under ``location`` when given) and return its name."""
    if location:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    else:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    return database


def replace_table(df: DataFrame, database: str, name: str, loan_buckets: int | None = None) -> DataFrame:
    """Replace the table ``name`` of ``database`` with the rows of ``df``; returns the stored table.

    The rows go to a fresh folder under the database's location, and the table
    is then registered with that folder.  A session whose catalog doesn't know
    the tables of an earlier session can therefore replace them too.
    """
    spark = df.sparkSession
    root = spark.catalog.getDatabase(database).locationUri.rstrip("/")
    writer = df.write.mode("overwrite").format("parquet").option("path", versions.new_version_path(f"{root}/{name}"))
    if loan_buckets:
        writer = writer.bucketBy(loan_buckets, "loan_id").sortBy("loan_id")
    writer.saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def write_portfolio(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    database: str,
    location: str | None = None,
    bucket_loans_by: int | None = None,
) -> DataFrame:
    """Replace the lending tables in ``database`` with ``tables`` and report rows written.

    The database is created when missing.  Tables are written parents first
    (customers, loans, emi_payments), each replaced as a whole with its
    declared types.  ``bucket_loans_by`` buckets loans and payments by
    ``loan_id`` so that later per-loan joins read co-located buckets without a
    shuffle.  The report counts the rows stored in each written table.
    """
    ensure_database(spark, database, location)
    order = [t for t in LENDING_TABLES if t in tables] + [t for t in tables if t not in LENDING_TABLES]
    for name in order:
        df = tables[name].select(*[F.col(f.name).cast(f.dataType) for f in TABLE_SCHEMAS[name].fields])
        replace_table(df, database, name, bucket_loans_by if name in ("loans", "emi_payments") else None)
    parts = [
        spark.table(f"`{database}`.`{name}`").agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written")
        )
        for name in order
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

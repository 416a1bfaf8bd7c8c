"""Readers and writers for the stored tables.

Tables are Parquet folders (or files) named after the table, or tables of a
relational database reached over JDBC. Every reader is lazy: Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook import schemas as S

TABLE_NAMES = (
    "workbooks",
    "sheet_rows",
    "product_catalog",
    "promotions",
    "legacy_promotions",
    "price_history",
)

_TYPES = {
    "product_catalog": S.CATALOG_TYPES,
    "promotions": S.PROMO_TYPES,
    "legacy_promotions": S.LEGACY_PROMO_TYPES,
    "price_history": S.HISTORY_TYPES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, types: dict) -> DataFrame:
    """Select the named columns in order, cast to their declared types."""
    return df.select([F.col(f"`{c}`").cast(t).alias(c) for c, t in types.items()])


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    df = spark.read.parquet(table_path(base_dir, name))
    if name in _TYPES:
        return conform(df, _TYPES[name])
    if name == "workbooks":
        return conform(df, {f.name: f.dataType for f in S.WORKBOOKS_SCHEMA.fields})
    if name == "sheet_rows":
        return conform(df, {f.name: f.dataType for f in S.SHEET_ROWS_SCHEMA.fields})
    return df


@dataclass
class Tables:
    """The six stored tables of one data set, read lazily."""

    workbooks: DataFrame
    sheet_rows: DataFrame
    product_catalog: DataFrame
    promotions: DataFrame
    legacy_promotions: DataFrame
    price_history: DataFrame


def read_tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(**{name: read_table(spark, base_dir, name) for name in TABLE_NAMES})


def read_jdbc(spark: SparkSession, url: str, table: str, split_by: str | None = None,
              partitions: int = 16, properties: dict | None = None) -> DataFrame:
    """Read a database table, in ranges of the number or date column ``split_by`` if one is named."""
    source = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if split_by is None:
        return source.load()
    low, high = source.load().agg(F.min(split_by).cast("string"), F.max(split_by).cast("string")).first()
    if low is None or low == high:
        return source.load()
    return source.options(partitionColumn=split_by, lowerBound=low, upperBound=high, numPartitions=partitions).load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               mode: str = "errorifexists", batch_size: int = 10000) -> None:
    """Write to a new database table.

    Spark's JDBC writer commits per partition, so a failed write can leave a
    partial table: always write to a new table and switch readers afterwards.
    Column names are quoted (``group`` is a reserved word).
    """
    props = {"batchsize": str(batch_size), **(properties or {})}
    (df.write.mode(mode).option("batchsize", props.pop("batchsize"))
       .jdbc(url, table, properties=props))


def run_transaction(spark: SparkSession, url: str, statements: list[str], properties: dict | None = None) -> None:
    """Run SQL statements in one database transaction; if one fails, none of them takes effect."""
    jvm = spark.sparkContext._jvm
    options = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        options.setProperty(key, str(value))
    connection = jvm.java.sql.DriverManager.getConnection(url, options)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().executeUpdate(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()

"""Where the pipeline keeps its tables, and month-level replacement.

A warehouse is a Spark database at a location: the lake (one row per object:
path, body, size, upload time), the two fact tables and the mart
(partitioned by report_date), and the side tables (failures, skipped files,
quarantine, catalogue). A suffix redirects every table name, so a trial load
leaves the main tables alone.

Months are replaced with ``INSERT OVERWRITE``: dynamically for months that
receive rows, and with a static partition clause for chosen months that end
up empty, so Spark itself clears them. Reruns therefore never duplicate rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradescope import schemas
from tradescope.sources.tables import read_table

FACT_PARTITION = "report_date"

_SIDE_SCHEMAS = {
    "skipped_files": T.StructType([
        T.StructField("path", T.StringType()), T.StructField("metric", T.StringType()),
        T.StructField("n_cols", T.IntegerType()), T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("line", T.StringType()), T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType())]),
    "failures": T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("ts", T.TimestampType()),
        T.StructField("country", T.StringType()), T.StructField("metric", T.StringType()),
        T.StructField("reason", T.StringType()), T.StructField("line", T.StringType()),
        T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]),
}
_PARTITIONS = {
    "imports_usd": ["report_date"], "imports_quantity": ["report_date"],
    "mart_imports": ["report_date"], "skipped_files": ["year", "month"],
    "failures": ["year", "month"], "raw_files": [],
}


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def mart_schema(spark: SparkSession) -> T.StructType:
    """Schema of the mart, from an empty plan over empty fact tables."""
    from tradescope.operators.mart import build_mart
    usd = spark.createDataFrame([], schemas.IMPORTS_USD)
    qty = spark.createDataFrame([], schemas.IMPORTS_QUANTITY)
    return build_mart(usd, qty).schema


class Warehouse:
    """A database of pipeline tables at ``root``; ``suffix`` is appended to every table name."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None, suffix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._attached: dict[str, str] = {}
        name = database or re.sub(r"[^A-Za-z0-9_]", "_", self.root.rsplit("/", 1)[-1]).lower()
        self.database = name or "trade"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}'")
        self._schemas = {
            "raw_files": schemas.LAKE_OBJECTS,
            "imports_usd": schemas.IMPORTS_USD,
            "imports_quantity": schemas.IMPORTS_QUANTITY,
            **_SIDE_SCHEMAS,
        }

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}{self.suffix}`"

    def location(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def ensure(self, name: str) -> str:
        """Create the table if absent (partitioned as the pipeline expects) and return its name."""
        if name in self._attached:
            raise ValueError(f"{name} is attached for reading only")
        schema = self._schemas.get(name)
        if schema is None and name == "mart_imports":
            schema = mart_schema(self.spark)
            self._schemas[name] = schema
        parts = _PARTITIONS.get(name, [])
        ordered = T.StructType([f for f in schema.fields if f.name not in parts]
                               + [f for f in schema.fields if f.name in parts])
        clause = f"PARTITIONED BY ({', '.join(parts)})" if parts else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.table(name)} ({_ddl(ordered)}) "
                       f"USING parquet {clause} LOCATION '{self.location(name)}'")
        return self.table(name)

    def read(self, name: str) -> DataFrame:
        """The table's rows in its canonical column order.

        The table's file listing is refreshed first: a stream's micro-batches
        write through their own session, whose cache this session cannot see.
        """
        if name in self._attached:
            table = read_table(self.spark, self._attached[name], name)
            return table.select(*[F.col(f.name).cast(f.dataType) for f in self._schemas[name].fields])
        name_sql = self.ensure(name)
        self.spark.catalog.refreshTable(name_sql)
        table = self.spark.table(name_sql)
        return table.select(*[f.name for f in self._schemas[name].fields])

    def columns(self, name: str) -> list[str]:
        """Insert order: data columns, then partition columns."""
        self.ensure(name)
        parts = _PARTITIONS.get(name, [])
        names = [f.name for f in self._schemas[name].fields]
        return [c for c in names if c not in parts] + parts

    def define_view(self, name: str, statement: str, source: str) -> str:
        """Create or replace a view that runs ``statement``, which reads ``FROM {source}``; it stores no rows."""
        statement = statement.replace(f"FROM {source}", f"FROM {self.ensure(source)}")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(name)} AS {statement}")
        return self.table(name)

    def append(self, name: str, rows: DataFrame) -> None:
        rows.select(*self.columns(name)).write.insertInto(self.ensure(name), overwrite=False)

    def replace_all(self, name: str, rows: DataFrame) -> None:
        """Rewrite the whole table."""
        table = self.ensure(name)
        cols = self.columns(name)
        parts = _PARTITIONS.get(name, [])
        out = rows.select(*cols)
        if parts:
            out = out.hint("rebalance", *parts).sortWithinPartitions(*parts)
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        try:
            out.write.insertInto(table, overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")

    def replace_partitions(self, name: str, rows: DataFrame, chosen: Iterable[dict],
                           sort_by: Iterable[str] = ()) -> None:
        """Make the chosen partitions hold exactly ``rows`` (empty when ``rows`` has none for one).

        ``rows`` must not be lazily derived from this same table; checkpoint it first.
        """
        table = self.ensure(name)
        cols = self.columns(name)
        parts = _PARTITIONS[name]
        out = rows.select(*cols).hint("rebalance", *parts).sortWithinPartitions(*parts, *sort_by)
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        out.write.insertInto(table, overwrite=True)
        chosen = [dict(c) for c in chosen]
        if not chosen:
            return
        filled = {tuple(r) for r in rows.select(*parts).distinct().collect()}
        types = {f.name: f.dataType.simpleString() for f in self._schemas[name].fields}
        nulls = ", ".join(f"CAST(NULL AS {types[c]}) AS `{c}`" for c in cols if c not in parts)
        # Only months that still hold old rows need a statement of their own.
        outdated = {tuple(r) for r in self.read(name).select(*parts).distinct().collect()} - filled
        for spec in chosen:
            if tuple(spec[p] for p in parts) not in outdated:
                continue
            clause = ", ".join(f"{p} = {_literal(spec[p])}" for p in parts)
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({clause}) "
                           f"SELECT * FROM (SELECT {nulls}) WHERE false")

    def attach(self, location: str, tables: Iterable[str]) -> "Warehouse":
        """Read the named tables where they lie in ``location``; they are not copied and can't be written to."""
        self._attached.update({name: location for name in tables})
        return self

    def seed_from(self, location: str, tables: Iterable[str] = ("raw_files", "imports_usd", "imports_quantity"),
                  chosen: Column | None = None) -> "Warehouse":
        """Initialise the warehouse's tables with the ``chosen`` rows, or all, of the stored tables at ``location``."""
        for name in tables:
            rows = read_table(self.spark, location, name)
            self.replace_all(name, rows if chosen is None else rows.where(chosen))
        return self


def _literal(value) -> str:
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    return str(value)


def month_dates(year: int, months: Iterable[int]) -> list[date]:
    return [date(year, m, 1) for m in months]


def months_frame(spark: SparkSession, year: int, months: Iterable[int]) -> DataFrame:
    """A small frame of the selected (year, month) pairs."""
    return spark.createDataFrame([(year, m) for m in months], "year int, month int")

"""Readers and writers of the stored Parquet tables.

Tables live as Parquet folders (or single Parquet files) under a location
passed in by the caller; nothing here names a fixed folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRADE_TABLES = (
    "report_pages", "raw_files", "imports_usd", "imports_quantity",
    "country_forms", "hs_code_mapping",
)


def table_path(location: str, name: str) -> str:
    """Path of a stored table: ``{location}/{name}.parquet`` if that exists, else ``{location}/{name}``."""
    single = f"{location.rstrip('/')}/{name}.parquet"
    if "://" not in single and not os.path.exists(single):
        return f"{location.rstrip('/')}/{name}"
    return single


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one stored table by name; times stored without a zone are UTC."""
    table = spark.read.parquet(table_path(location, name))
    zoneless = [f.name for f in table.schema.fields if f.dataType.typeName() == "timestamp_ntz"]
    return table.withColumns({c: F.from_utc_timestamp(F.col(c).cast("timestamp"), F.current_timezone())
                              for c in zoneless})


def read_facts(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """Scan the value and quantity fact tables."""
    return read_table(spark, location, "imports_usd"), read_table(spark, location, "imports_quantity")


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))

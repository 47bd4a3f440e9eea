"""Table access and the CSV and Parquet sources and sinks.

Tables are Parquet files named after the table inside a data folder. Reads
never infer a schema from data: CSV reads take an explicit schema, and the
Parquet feature table is checked for its entity key before use.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``modificationTime, path, length`` of the named table's Parquet files; their contents are not read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
            .load(table_path(data_dir, name)).select("modificationTime", "path", "length"))


def _digest(row) -> str:
    return hashlib.sha1(repr(tuple(row)).encode()).hexdigest()[:16]


def table_version(spark: SparkSession, data_dir: str, name: str) -> str:
    """A tag of the table as it is now; it changes when a file is added or replaced."""
    file = F.xxhash64("modificationTime", "path", "length").cast("decimal(38,0)")
    return _digest(table_files(spark, data_dir, name).agg(F.count(F.lit(1)), F.sum(file)).first())


def table_origin(spark: SparkSession, data_dir: str, name: str) -> str:
    """A tag of the table's first file; it stays the same while files are only added."""
    return _digest(table_files(spark, data_dir, name).agg(F.min(F.struct("modificationTime", "path", "length"))).first()[0])


# A CSV file whose fields may hold line breaks is read by one task, so files stay small.
ROWS_PER_CSV_FILE = 100_000


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headed CSV folder, replacing the folder.

    Fields with commas, quotes or line breaks are quoted and escaped so they
    read back unchanged, as does surrounding white space; timestamps keep
    their microseconds.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
       .option("escape", '"')
       .option("quoteAll", False)
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("nullValue", "")
       .option("emptyValue", '""')
       .csv(path))


# Stands for an empty unquoted field while reading, so that a null and an empty
# string (quoted in the file) stay apart. It never appears in a file.
NULL_MARK = "\u0000null"


def csv_scan(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed CSV folder with an explicit schema.

    A missing path raises Spark's path-not-found error rather than giving an
    empty table.
    """
    return (spark.read
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
            .option("nullValue", NULL_MARK)
            .option("emptyValue", "")
            .option("enforceSchema", False)
            .schema(schema)
            .csv(path))


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a Parquet folder, replacing it, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def parquet_scan(spark: SparkSession, path: str, key: str | None = None) -> DataFrame:
    """Read a Parquet folder; with ``key``, fail when that column is absent."""
    df = spark.read.parquet(path)
    if key is not None and key not in df.columns:
        raise ValueError(f"entity key column '{key}' is missing from {path}")
    return df


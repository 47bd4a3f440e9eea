"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sanaflow.session import work_dir

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Later stages restart from the written table, so a lost executor costs only
    the tasks that it was running.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

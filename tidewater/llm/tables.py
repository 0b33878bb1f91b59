"""Tables that an operator writes once and reads several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import shared_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later stages, and tasks repeated after a lost executor, read the written
    files instead of computing the rows again.
    """
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """The stored table ``name`` under the data folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")

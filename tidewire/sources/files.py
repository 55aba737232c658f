"""Binary files written and read by Spark, so that they can lie in any store that Spark reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_binary_files(df: DataFrame, path: str, column: str = "data") -> None:
    """Write each value of a binary column as a file of its own in the new folder ``path``.

    Spark's text writer stores the bytes as they are, followed by a line
    break, which readers of the file have to ignore.  Only finished tasks
    leave files.
    """
    df.where(f"{column} is not null").selectExpr(f"cast({column} as string) as value").write.option("maxRecordsPerFile", 1).text(path)


def read_binary_files(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``data`` of each file that ``write_binary_files`` wrote to the folder ``path``, or of the one file ``path``."""
    return spark.read.format("binaryFile").load(path).where("length > 0").selectExpr("path", "content as data")

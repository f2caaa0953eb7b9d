"""Write tables as directories of part files, one per task, overwriting any previous output.

Part files are named in partition order, so a sorted DataFrame keeps its order across them. Paths
containing anything other than Spark output are rejected, to prevent data loss from a mistyped path.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from careworth.sources.csv_files import RFC_4180_OPTIONS
from careworth.sources.storage import exists, contains_only_spark_output

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def _overwrite_writer(
    df: DataFrame, path: str, prefix: str = "part-"
) -> DataFrameWriter:
    if not contains_only_spark_output(df.sparkSession, path, prefix):
        raise FileExistsError(f"{path} holds something other than an earlier output")
    return df.write.mode("overwrite").option(_SUCCESS_MARKER_OPTION, True)


def _rename_to_headers(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(*headers).toDF(*headers.values())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a table was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    _overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Overwrite a Parquet table, partitioned by ``column``."""
    _overwrite_writer(df.hint("rebalance", column), path, f"{column}=").partitionBy(
        column
    ).parquet(path)


def write_once(df: DataFrame, path: str) -> DataFrame:
    """Write Parquet unless a complete table already exists, and return the stored table."""
    if is_complete(df.sparkSession, path):
        return df.sparkSession.read.schema(df.schema).parquet(path)
    return overwrite_table(df, path)


def overwrite_csv(
    df: DataFrame, path: str, headers: Mapping[str, str], compression: str | None = None
) -> None:
    """Write the columns in ``headers`` as RFC 4180 CSV, with untrimmed text and nulls left empty.

    ``compression`` is a codec supported by Spark's CSV writer. ``gzip`` files are not splittable,
    so keep partition sizes bounded when using it.
    """
    _overwrite_writer(_rename_to_headers(df, headers), path).csv(
        path,
        compression=compression,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **RFC_4180_OPTIONS,
    )


def overwrite_json(
    df: DataFrame, path: str, headers: Mapping[str, str] | None = None
) -> None:
    """Write JSON Lines, including null fields."""
    output_df = _rename_to_headers(df, headers) if headers else df
    _overwrite_writer(output_df, path).json(path, ignoreNullFields=False)

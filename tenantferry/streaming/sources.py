"""Streaming reads of table locations.

Spark's file stream source watches a folder.  A table stored as one Parquet file is streamed by
watching its folder with a file-name filter; a table stored as a folder is watched directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantferry.sources import schemas


def _fs_path(spark: SparkSession, location: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_path(spark, location)
    return fs.exists(path)


def _is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _fs_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def stream_table(
    spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over a table location, read with the table's declared schema."""
    reader = spark.readStream.schema(schemas.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, location):
        folder, _, file_name = location.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(location)

"""The file system that holds a path: HDFS, an object store or the local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path as its object."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_of(spark: SparkSession, folder: str) -> str:
    """The absolute path of ``folder`` without scheme and host."""
    fs, path = file_system(spark, folder)
    return fs.makeQualified(path).toUri().getPath()

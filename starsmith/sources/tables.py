"""Reading source tables and locating the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written work tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    the cluster names it, so every executor can reach it.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    ctx = spark.sparkContext.getCheckpointDir()
    if ctx:
        return ctx.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for work tables")


def source_tag(source_dir: str) -> str:
    """A short name for a source folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def work_root(spark: SparkSession, source_dir: str, purpose: str) -> str:
    """A folder under the shared folder, specific to one source and purpose."""
    return f"{shared_dir(spark)}/starsmith/{source_tag(source_dir)}/{purpose}"


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def has_committed_child(spark: SparkSession, path: str) -> bool:
    """Whether any folder directly under ``path`` holds a committed Spark
    write (its success marker exists)."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return False
    return any(fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
               for st in fs.listStatus(folder) if st.isDirectory())


def stream_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table read as a stream of files: new files under its folder
    are picked up as they land. A table stored as a single file is streamed
    from the source folder, limited to that file name."""
    path = f"{source_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)

"""Reading the log and its metadata tables, as batches or as a stream.

Every table is read with an explicit schema: nothing is inferred from the
files, so a stray file with a different layout fails loudly instead of
silently changing column types.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logcursor.schema import TABLE_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return posixpath.join(base_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed log (a Parquet file or folder) with the log schema."""
    return spark.read.schema(TABLE_SCHEMAS["log_records"]).parquet(path)


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Data files directly in a folder, hidden and unfinished ones left out."""
    hpath, fs = _file_system(spark, path)
    if not fs.exists(hpath):
        return []
    found = [s.getPath() for s in fs.listStatus(hpath) if s.isFile()]
    return sorted(p.toString() for p in found if not p.getName().startswith(("_", ".")))


def _is_file(spark: SparkSession, path: str) -> bool:
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read Parquet files as a stream with a fixed schema.

    ``path`` may be a folder that receives new files or a single file. The
    file source only watches folders, so a single file is read as its folder
    filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if _is_file(spark, path):
        parent, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(parent)
    return reader.parquet(path)


def stream_log(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landed log as a stream with the log schema."""
    return stream_parquet(
        spark, path, TABLE_SCHEMAS["log_records"], max_files_per_trigger
    )


class LogTables:
    """The tables of one deployment: the log, its metadata and group progress.

    ``base_dir`` holds one ``<name>.parquet`` per table. Each accessor returns
    a fresh lazy DataFrame, so Catalyst prunes columns and pushes filters per
    query.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def path(self, name: str) -> str:
        return table_path(self.base_dir, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @property
    def log(self) -> DataFrame:
        return self.read("log_records")

    @property
    def commits(self) -> DataFrame:
        return self.read("commits")

    @property
    def acks(self) -> DataFrame:
        return self.read("acks")

    @property
    def deliveries(self) -> DataFrame:
        return self.read("deliveries")

    @property
    def topics(self) -> DataFrame:
        return self.read("topics")

    @property
    def groups(self) -> DataFrame:
        return self.read("consumer_groups")

    @property
    def partitions(self) -> DataFrame:
        return self.read("topic_partitions")

    def stream_log(self, max_files_per_trigger: int | None = None) -> DataFrame:
        return stream_log(self.spark, self.path("log_records"), max_files_per_trigger)

"""Reading the input tables.

Every table is one Parquet dataset named ``<name>.parquet`` under a base
folder. Callers select the columns they need right after reading so that
Catalyst prunes the scan (``ReadSchema`` lists only those columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, *columns: str) -> DataFrame:
    """Read one table; with ``columns`` only those are scanned.

    A small table stored as fewer splits than the cluster has cores (one
    file, one row group) would run every later narrow step in that many
    tasks; such input is spread round-robin over the cores first. Large
    tables are never reshuffled here: they arrive in many splits.
    """
    df = spark.read.parquet(table_path(base_dir, name))
    if columns:
        df = df.select(*columns)
    return spread_small_input(spark, df)


# Inputs estimated above this size are left in their own splits.
SPREAD_MAX_BYTES = 1 << 30


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of the DataFrame's result."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def spread_small_input(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Spread a small input with too few splits over all cores (see :func:`read_table`)."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores and estimated_bytes(df) <= SPREAD_MAX_BYTES:
        return df.repartition(cores)
    return df


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the Hadoop file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def read_path_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema=None
) -> DataFrame:
    """Read a Parquet folder (or a single Parquet file) as a stream of its files.

    The schema is taken from the batch reader once, so the stream never
    infers it. A single file is watched through its folder with a file-name
    filter, so files added beside it later are not mixed in.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, _, file_name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", file_name).parquet(folder)


def read_table_stream(
    spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read one table as a stream of the files that land in it."""
    return read_path_stream(spark, table_path(base_dir, name), max_files_per_trigger)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly inside ``folder`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]

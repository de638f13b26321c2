"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for hour and minute starts, AQE to size
# shuffles at run time and to split skewed partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(app: str = "rollwise", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Jobs report hour and minute starts in UTC whatever the caller's zone."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Shuffles start with this many partitions; those that turn out small are joined
# until one has the size that a task should take.
SHUFFLE_SIZES = {
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": 1000,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
}


def size_shuffles(spark: SparkSession) -> None:
    """Let the number of a shuffle's tasks grow with its data, not the share of a task.

    For steps that turn one row into many. A session that names its own initial number
    of partitions keeps its settings, and one with more shuffle partitions keeps these.
    """
    initial = next(iter(SHUFFLE_SIZES))
    if spark.conf.get(initial, None) is None:
        for key, value in SHUFFLE_SIZES.items():
            spark.conf.set(key, value)
        spark.conf.set(initial, max(SHUFFLE_SIZES[initial], int(spark.conf.get("spark.sql.shuffle.partitions"))))


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Jobs never fall back to a machine-local folder: a job that
    must write state fails clearly when no shared folder is configured.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that keep state or write tables "
            "need a shared folder for them"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work root for one run of one job."""
    return f"{work_root(spark)}/rollwise/{name}-{uuid.uuid4().hex[:12]}"


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` once to a fresh table in the work root and read it back.

    Used for small tables that several later steps read (rule versions), so
    their lineage is computed once and cut; the table lives in the shared
    folder, so it survives the loss of any executor.
    """
    path = f"{new_work_dir(spark, name)}/table"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable in the Python workers, as ``--py-files`` would.

    Jobs that run Python on executors (stateful pandas handlers, sink
    writers) call this once per application. The archive is built in the
    shared work root and handed to Spark, which copies it to every executor.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    folder = new_work_dir(spark, "pyfiles")
    local = folder[len("file:") :] if folder.startswith("file:") else folder
    if "://" in local:
        raise RuntimeError("install rollwise on the executors when the work root is not a mounted folder")
    os.makedirs(local, exist_ok=True)
    archive = os.path.join(local, "rollwise.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

"""Where jobs write, and how a table version becomes visible atomically.

Jobs write under the shared folder the cluster names in `spark.checkpoint.dir`
(never a machine-local temporary folder), unless the caller passes a path.

Tables maintained by repeated runs or micro-batches keep a commit log next to
their data: one short record per step (version, data folders, arrival mark),
appended only after the step's data is written. Readers look at the folders
named by the newest record, so a step that stops half way leaves nothing
visible, and incremental jobs restart from the last recorded arrival mark.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"

_COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("paths", T.ArrayType(T.StringType())),
        T.StructField("mark", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("marks", T.MapType(T.StringType(), T.LongType())),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's configuration.

    Only a local-mode session (one machine) without that setting gets a fresh
    folder of its own, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        sc = spark.sparkContext
    except Exception as exc:  # a remote session exposes no SparkContext
        raise RuntimeError("spark.checkpoint.dir is not set; pass an output path or configure it") from exc
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; pass an output path or configure it")
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


# Work folders that this process has named, the only ones that discard() removes.
_own_work_dirs: set[str] = set()


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    folder = f"{shared_root(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"
    _own_work_dirs.add(folder)
    return folder


def discard(spark: SparkSession, folder: str) -> None:
    """Remove a work folder that this process made and that nothing reads any more.

    Any other folder is refused, so no path from a parameter or a commit log is ever removed.
    """
    if folder not in _own_work_dirs:
        raise ValueError(f"{folder} is not a work folder of this process")
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)
    _own_work_dirs.remove(folder)


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table of its own in a fresh work folder, for results that are read more than once.

    A lost executor then costs at most the tasks that it ran, not the steps before.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@dataclass(frozen=True)
class Commit:
    version: int
    paths: list[str]
    # Arrival time up to which rows are in the table, in microseconds since 1970 (UTC).
    mark: int | None
    # The same for each source table, where a table is made from several.
    marks: dict[str, int] = field(default_factory=dict)


def latest_commit(spark: SparkSession, table_dir: str) -> Commit | None:
    """The newest committed version of a table, or None before the first commit.

    The commit log holds one short row per run; only its newest row is fetched.
    """
    try:
        log = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir}/{COMMITS}")
    except AnalysisException:
        return None
    row = log.orderBy(F.col("version").desc()).first()
    if row is None:
        return None
    return Commit(int(row["version"]), list(row["paths"]), row["mark"], row["marks"] or {})


def superseded_folders(spark: SparkSession, table_dir: str, keep: int = 2) -> list[str]:
    """Data folders that none of the `keep` newest versions of a table needs.

    They can be removed with the storage's own tools once no reader uses a version that
    old. The library itself removes nothing that an earlier run has written.
    """
    log = spark.read.schema(_COMMIT_SCHEMA).json(f"{table_dir}/{COMMITS}").select("version", F.explode("paths").alias("path"))
    oldest_kept = log.agg(F.max("version")).first()[0] - keep + 1
    last_use = log.groupBy("path").agg(F.max("version").alias("version"))
    return [r["path"] for r in last_use.filter(F.col("version") < oldest_kept).orderBy("version", "path").collect()]


def commit(
    spark: SparkSession, table_dir: str, version: int, paths: list[str], mark: int | None, marks: dict[str, int] | None = None
) -> None:
    """Make a version visible by appending its commit record (after its data is written)."""
    record = spark.createDataFrame(
        [(version, paths, mark, datetime.now(), marks or {})], _COMMIT_SCHEMA
    ).coalesce(1)
    record.write.mode("append").json(f"{table_dir}/{COMMITS}")


def version_folder(table_dir: str, version: int) -> str:
    """The folder of one version. A retried step rewrites the same folder with the
    same content, because each version is computed from the one before it."""
    return f"{table_dir}/v{version:08d}"


def read_committed(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest committed version (empty before the first commit)."""
    c = latest_commit(spark, table_dir)
    if c is None or not c.paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*c.paths)

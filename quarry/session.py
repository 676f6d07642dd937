"""Session helpers: shared work folders and access to the file systems that Spark reads.

Jobs that keep state between runs (k-means rounds, streaming checkpoints) write under
the shared folder the cluster names in ``spark.checkpoint.dir``. Files are only looked at through
Spark's readers, so the same code runs on a local disk, HDFS or an object store.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; fails clearly when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder to write to"
        )
    return root.rstrip("/")


def reliable_checkpoint(df):
    """``df.checkpoint()`` into the shared folder named by ``spark.checkpoint.dir``.

    When the SparkContext has no checkpoint folder yet, the session's setting is applied to it.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a stateful job, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/quarry/{name}-{uuid.uuid4().hex[:12]}"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and modification time of each file under ``path``; nothing is read from the files."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return files.select("path", "length", "modificationTime")


def input_fingerprint(spark: SparkSession, paths: list[str], *extra: object) -> str:
    """A short digest of the files under ``paths`` (name, size, modification time) and ``extra``.

    Changes whenever an input file is added, removed or rewritten, so work saved under a folder
    named by it is reused only for the same inputs.
    """
    files = _files(spark, paths[0])
    for path in paths[1:]:
        files = files.unionByName(_files(spark, path))
    found = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()
    return hashlib.sha1(repr((tuple(found), extra)).encode("utf-8")).hexdigest()[:16]


def path_exists(spark: SparkSession, path: str) -> bool:
    try:
        _files(spark, path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a file; false for a folder of files."""
    first = _files(spark, path).first()
    return first is not None and first["path"].rsplit("/", 1)[-1] == path.rsplit("/", 1)[-1]


def mark_finished(spark: SparkSession, state_dir: str, step: str) -> None:
    """Records that ``step`` of a stateful job has written all of its result."""
    spark.range(1).select(F.lit(step).alias("step")).write.mode("append").parquet(f"{state_dir}/finished")


def finished_steps(spark: SparkSession, state_dir: str) -> list[str]:
    """The steps recorded by ``mark_finished``, in order of their names."""
    if not path_exists(spark, f"{state_dir}/finished"):
        return []
    return sorted(r[0] for r in spark.read.schema("step string").parquet(f"{state_dir}/finished").distinct().collect())


def default_parallelism(spark: SparkSession) -> int:
    return max(int(spark.sparkContext.defaultParallelism), 1)

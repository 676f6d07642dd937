"""Tables that a job writes for itself and reads more than once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from quarry.session import new_work_dir

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries built and run inside leave no shuffle files behind.

    Spark otherwise keeps these until its driver happens to collect its garbage, so a job of many
    steps would hold those of most steps at once.
    """
    before = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to the shared folder of ``spark.checkpoint.dir`` and read back.

    Later steps then neither repeat the work nor depend on an executor that computed it.
    """
    path = new_work_dir(rows.sparkSession, name)
    with freed_shuffles(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)

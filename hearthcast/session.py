"""Build a SparkSession tuned for these jobs. The jobs also work with any other session."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Plans over sheets have hundreds of columns, and their explain output is rebuilt after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(conf_overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session, applying ``conf_overrides`` on top of the defaults."""
    builder = SparkSession.builder.appName("hearthcast")
    return builder.config(
        map=DEFAULT_SPARK_CONF | dict(conf_overrides or {})
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, which executors all reach.

    A session that runs in a single process and names none is given a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hearthcast-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")

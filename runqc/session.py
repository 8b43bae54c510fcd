"""Spark session settings and the shared scratch folder.

Jobs that stage rows (loads, snapshots, exports, streams) write under the
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  Only a local-mode session without that setting gets a private
temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


# Tables and staged rows take about a third less room than with Parquet's usual codec.
PARQUET_CODEC = "zstd"


def build_session(
    master: str = "local[*]",
    app_name: str = "runqc",
    shuffle_partitions: int = 8,
    extra_conf: dict | None = None,
) -> SparkSession:
    """A session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Operators that run pandas code on executors need ``runqc`` there.  A
    deployment normally ships it with ``--py-files``; otherwise the package is
    zipped once per context and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    import os
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="runqc-pkg-")
    archive = os.path.join(out_dir, "runqc.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A local-mode session without ``spark.checkpoint.dir`` gets a fresh
    temporary folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return (sc.getCheckpointDir() or conf_dir).rstrip("/")
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="runqc-ckpt-"))
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")


def checkpointed(df: DataFrame, label: str = "stage") -> DataFrame:
    """``df`` computed once, written as Parquet under the shared checkpoint folder, and read back.

    This cuts the lineage: later passes read the written rows instead of
    recomputing the plan, and the files survive the loss of an executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path, compression=PARQUET_CODEC)
    return df.sparkSession.read.parquet(path)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one job's staged output."""
    return f"{checkpoint_root(spark)}/runqc-{label}-{uuid.uuid4().hex[:12]}"

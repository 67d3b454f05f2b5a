"""Session helpers: sensible defaults, a shared work folder and worker imports."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_SHIPPED: set[str] = set()
_STAGED: list[str] = []
_KEPT: list[DataFrame] = []


def build_session(master: str = "local[*]", app: str = "driftwatch", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured for these jobs (AQE, UTC, Arrow, no web UI)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Only a local-mode session (a test or a single-machine run) without the
    setting gets a fresh folder of its own; on a cluster a machine-local folder
    would not survive a lost executor, so the setting is required there.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if not conf:
        conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not conf:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")
        conf = tempfile.mkdtemp(prefix="driftwatch-")
        spark.conf.set("spark.checkpoint.dir", conf)
    spark.sparkContext.setCheckpointDir(conf)
    return conf


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    return path


def ship_package(spark: SparkSession) -> None:
    """Make ``driftwatch`` importable on Python workers (once per context)."""
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="driftwatch-pkg-"), "driftwatch.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(out)
    _SHIPPED.add(key)


def materialize(df):
    """Cut lineage: write ``df`` as Parquet under the shared checkpoint folder
    and read it back (one job; ``checkpoint()`` would compute ``df`` twice).

    Used where a frame feeds several branches of one job, so the expensive
    ordering and windowing run once, and a lost executor re-reads the files
    instead of recomputing the whole chain.
    """
    spark = df.sparkSession
    path = run_folder(spark, "stage")
    _STAGED.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep its rows on the executors that made them, on disk where memory is short.

    Unlike the files of ``materialize``, the rows stay dealt out as they are, so steps that group them
    by the same keys don't shuffle them again. A lost executor's rows are computed anew.
    """
    mark = F.lit(uuid.uuid4().hex)  # or Spark would answer a later reading of the same folder from these rows
    kept = df.where(mark == mark).persist()
    _KEPT.append(kept)
    kept.count()
    return kept


def drop_staged(spark, kept: int = 0, staged: int = 0) -> None:
    """Remove what ``materialize`` and ``keep`` stored in this process, but for the first ``staged`` and ``kept`` frames.

    For the end of a job: frames that read the files of ``materialize`` can't be used any more.
    """
    while len(_KEPT) > kept:
        _KEPT.pop().unpersist()
    while len(_STAGED) > staged:
        path = spark._jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def dropped_after(spark):
    """Remove what ``materialize`` and ``keep`` store inside when the block ends.

    For a step that is repeated: it would otherwise leave its intermediate frames until the whole job ends.
    """
    before = len(_KEPT), len(_STAGED)
    try:
        yield
    finally:
        drop_staged(spark, *before)


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """One Parquet table of a data folder."""
    return spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))

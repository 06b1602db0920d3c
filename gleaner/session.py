"""Session-level helpers shared by every job.

* one load time per run (``RunStamp``), stamped on every layer a job writes;
* the shared checkpoint folder the cluster names in ``spark.checkpoint.dir``;
"""

from __future__ import annotations

import datetime as _dt
import os
import shutil
import tempfile
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunStamp:
    """The start of one run as UTC wall-clock time without a zone.

    Every layer written by one run carries the same value, so the clean,
    raw and line tables of a run can be matched to each other.
    """

    at: _dt.datetime = field(
        default_factory=lambda: _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    )

    def column(self) -> Column:
        return F.lit(self.at.isoformat(sep=" ")).cast("timestamp_ntz")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a local one only in local mode.

    On a cluster the folder must be named by ``spark.checkpoint.dir``; a
    machine-local temporary folder would be lost with its executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if path:
        spark.sparkContext.setCheckpointDir(path)
        return path
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    path = tempfile.mkdtemp(prefix="gleaner-ckpt-")
    spark.conf.set("spark.checkpoint.dir", path)
    spark.sparkContext.setCheckpointDir(path)
    return path


def pin(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a plan is read more than once and must give the same rows
    each time (sorted numbering, per-partition offsets), and so that a lost
    executor does not force a recomputation from the sources.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for a job's own tables."""
    base = checkpoint_dir(spark)
    if "://" not in base:
        base = os.path.abspath(base)
    return f"{base.rstrip('/')}/gleaner/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession | None = None) -> None:
    """Make this package importable by Python workers (for pandas UDFs).

    The package folder is zipped once per application and added with
    ``addPyFile``, so executors on a cluster receive it with the job.
    """
    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="gleaner-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "gleaner"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)

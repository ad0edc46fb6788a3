"""Session helpers: the shared work folder and Spark settings the jobs rely on.

Jobs that store tables or cut lineage write below the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage, so the library never invents one there.  Only a local-mode session
without the setting (tests, notebooks on one machine) gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared work folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    A local-mode session without one gets a private temporary folder, which
    is also registered as its checkpoint folder.  A cluster session without
    one is an error: a machine-local folder would not survive executor loss.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="patfold-")
        spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder below the shared work folder, e.g. ``work_dir(spark, "datasets")``."""
    return os.path.join(checkpoint_root(spark), "patfold", *parts)


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared work folder for one run's output."""
    return work_dir(spark, *parts, uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a work table in the shared folder and read it back.

    Used where one intermediate result feeds several outputs: it is computed
    once, and a lost executor recomputes from the stored copy rather than
    from the sources.
    """
    path = fresh_dir(df.sparkSession, "work")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and cut its lineage with a copy in the shared work folder.

    Spark deletes the copy once nothing refers to the result any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers.

    Jobs that run Python on executors, such as the workbook parser, call this first.  The package is zipped once per
    SparkContext into the shared work folder and added with ``addPyFile``,
    as ``--py-files`` would do; a package already installed on the
    executors is simply shadowed by the same code.
    """
    import io
    import zipfile

    from patfold.plans import storage

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    path = os.path.join(work_dir(spark, "code", uuid.uuid4().hex), "patfold.zip")
    storage.write_bytes(spark, path, buf.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(sc.applicationId)

"""Session construction and shared working folders.

Jobs that write tables, models or streaming checkpoints put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder must be a
shared file system (HDFS, object store) on a cluster; it is read from the
session and only filled in here for local sessions that leave it unset.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_session(app_name: str = "ledgerhawk", master: str | None = None,
                shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs rely on (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()))
    return sc.getCheckpointDir()


def _base_dir(spark: SparkSession) -> str:
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the outputs of one job run, under the shared checkpoint folder."""
    return f"{_base_dir(spark)}/ledgerhawk-runs/{name}/{uuid.uuid4().hex}"


def code_fingerprint() -> str:
    """Digest of the package sources, so artefacts saved by other code are not reused."""
    package_dir = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(package_dir)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    digest.update(name.encode("utf-8"))
                    digest.update(fh.read())
    return digest.hexdigest()[:16]


def stable_dir(spark: SparkSession, kind: str, *keys: str) -> str:
    """A folder named by a fingerprint of ``keys`` and of the code, reused by later runs (saved models)."""
    digest = hashlib.sha1("\x1f".join((code_fingerprint(),) + keys).encode("utf-8")).hexdigest()[:16]
    return f"{_base_dir(spark)}/ledgerhawk-{kind}/{digest}"


def path_fingerprint(spark: SparkSession, path: str) -> str:
    """Size, number of files and time of change of an input on any file system, so saved models follow changed data."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    content = files.getContentSummary(place)
    return f"{path}:{content.getLength()}:{content.getFileCount()}:{files.getFileStatus(place).getModificationTime()}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``ledgerhawk`` importable in Python workers (once per application) via ``addPyFile``.

    Jobs with Pandas UDFs call this before running; the zip holds only the package sources.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(package_dir)
    archive = os.path.join(tempfile.mkdtemp(prefix="run-", dir=tempfile.gettempdir()), "ledgerhawk.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(archive)
    _SHIPPED.add(app)

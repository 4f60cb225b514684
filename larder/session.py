"""Session helpers: the shared folder for checkpoints and written tables."""

from __future__ import annotations

import pathlib
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or stage intermediate tables write there. When the
    setting is unset and Spark runs in local mode, a fresh folder is created
    and registered as the checkpoint folder; on a cluster an unset setting is
    an error, since a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        d = tempfile.mkdtemp(prefix="larder-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def fresh_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused path under the shared folder."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    Jobs with Python functions on executors need the package there. When the
    shared folder is a local path (local mode), the package is zipped into it
    and registered with ``addPyFile``, as ``--py-files`` would; on a cluster,
    install the package on the executors or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    folder = shared_dir(spark)
    if "://" in folder and not folder.startswith("file:"):
        return
    root = pathlib.Path(__file__).resolve().parent
    target = f"{fresh_path(spark, 'pyfiles')}.zip".removeprefix("file:")
    with zipfile.ZipFile(target, "w") as z:
        for f in root.rglob("*.py"):
            z.write(f, pathlib.Path(root.name) / f.relative_to(root))
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)

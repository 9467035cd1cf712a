"""Session-level helpers: where jobs keep their written tables, and shipping the
package to Python workers."""

from __future__ import annotations

import hashlib
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "stormline.warehouse.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"

_shipped: set[str] = set()
_fingerprint: list[str] = []


def code_fingerprint() -> str:
    """A short hash of the package's own source files.

    Job folders include it, so stored models, tables and stream checkpoints
    written by one version of the code are never read by another.
    """
    if not _fingerprint:
        root = os.path.dirname(os.path.abspath(__file__))
        digest = hashlib.sha1()
        for base, dirs, files in sorted(os.walk(root)):
            dirs.sort()
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    digest.update(os.path.relpath(full, root).encode())
                    with open(full, "rb") as fh:
                        digest.update(fh.read())
        _fingerprint.append(digest.hexdigest()[:10])
    return _fingerprint[0]


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and stream progress.

    ``stormline.warehouse.dir`` wins when set; otherwise the folder named by
    ``spark.checkpoint.dir``.  The session must name one of them: jobs never fall
    back to a machine-local folder.
    """
    conf = spark.conf
    path = conf.get(WAREHOUSE_CONF, None) or conf.get(CHECKPOINT_CONF, None)
    if not path:
        path = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not path:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or {CHECKPOINT_CONF} to a shared folder before running jobs"
        )
    return path.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str, job: str) -> str:
    """A stable output folder for one job over one set of input tables.

    The folder is keyed by the input location, so runs over different inputs never
    read each other's outputs, and by the code fingerprint, so changed code never
    reads what older code wrote.
    """
    where = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    key = hashlib.sha1(where.rstrip("/").encode()).hexdigest()[:12]
    name = where.rstrip("/").rsplit("/", 1)[-1] or "tables"
    return f"{shared_dir(spark)}/stormline-{code_fingerprint()}/{name}-{key}/{job}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Give ``SparkContext`` a checkpoint folder when it has none.

    Iterative MLlib estimators checkpoint through it to cut long lineages.  The
    session's ``spark.checkpoint.dir`` is used when set, else the shared folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        base = spark.conf.get(CHECKPOINT_CONF, None) or shared_dir(spark)
        sc.setCheckpointDir(f"{base.rstrip('/')}/rdd-checkpoints")
    return sc.getCheckpointDir()


def ship_package(spark: SparkSession) -> None:
    """Make ``stormline`` importable by Python workers (grouped pandas functions).

    The package is zipped once per SparkContext and added with ``addPyFile``, the
    same mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    ident = sc.applicationId
    if ident in _shipped:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    out = os.path.join(tempfile.mkdtemp(prefix="stormline-pyfiles-"), "stormline.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, dirs, files in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(out)
    _shipped.add(ident)

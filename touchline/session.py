"""Spark session settings and the shared work folder.

Jobs that write intermediate or result tables need a folder every executor
can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the library reads it from the session and never invents a machine-local
folder there.  Only a local-mode session without the setting (tests, a
laptop) gets a fresh temporary folder.
"""

from __future__ import annotations

import os
import sys
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "touchline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on.

    Time zone is pinned to UTC because every stored date and time is UTC;
    adaptive execution coalesces small shuffles and splits skewed joins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def _checkpoint_setting(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def shared_dir(spark: SparkSession, purpose: str = "run") -> str:
    """Return a fresh sub-folder of the shared checkpoint folder.

    Each call gets a new folder, so concurrent or repeated runs never
    overwrite each other's intermediate files.
    """
    base = _checkpoint_setting(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder all executors share")
        base = tempfile.mkdtemp(prefix="touchline-")
        spark.sparkContext.setCheckpointDir(base)
    if "://" not in base and not base.startswith("/"):
        base = os.path.abspath(base)
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[tuple[str, str]] = set()


def ship_code(spark: SparkSession, *packages) -> None:
    """Make Python packages importable in the Python workers of this session.

    Grouped-map and Arrow functions are pickled by reference to their
    module, so executors must be able to import it.  A package that is not
    installed on the cluster is zipped once per session on the driver and
    distributed with ``addPyFile``; later Python tasks get it on their path.
    """
    import touchline

    sc = spark.sparkContext
    for pkg in packages or (touchline,):
        name = pkg.__name__.split(".")[0]
        key = (sc.applicationId, name)
        if key in _SHIPPED:
            continue
        top = sys.modules[name]
        src = os.path.dirname(os.path.abspath(top.__file__))
        out = os.path.join(tempfile.mkdtemp(prefix="ship-"), f"{name}.zip")
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
            for folder, _, names in os.walk(src):
                if "__pycache__" in folder:
                    continue
                for n in names:
                    if n.endswith(".py") or n.endswith(".sql"):
                        full = os.path.join(folder, n)
                        z.write(full, os.path.join(name, os.path.relpath(full, src)))
        sc.addPyFile(out)
        _SHIPPED.add(key)

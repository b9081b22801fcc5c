"""A SparkSession configured the way the jobs expect.

Jobs only *read* settings from the session they are given; this builder is for
command-line runs and tests. On a cluster, submit with the cluster's own settings
and keep ``spark.sql.session.timeZone=UTC`` so wall-clock trip times are not
shifted when a job turns them into instants.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from ridelake.workspace import work_root

PACKAGE_DIR = Path(__file__).resolve().parent
_shipped: set[tuple[int, str]] = set()

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "ridelake",
                  extra: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone so timestamp_ntz <-> timestamp conversions keep wall-clock values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _package_zip() -> tuple[bytes, str]:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(PACKAGE_DIR.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts and path.suffix != ".pyc":
                zf.write(path, Path(PACKAGE_DIR.name) / path.relative_to(PACKAGE_DIR))
    data = buffer.getvalue()
    return data, hashlib.sha256(data).hexdigest()[:16]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers (once per session).

    Jobs that run Python on executors (batch scoring, stateful dedup, paged reads) pickle
    functions that live in this package; the package is zipped into the shared work folder
    and added to the session's Python files, as ``--py-files`` would.
    """
    root = work_root(spark)
    if "://" in root and not root.startswith("file:"):
        # A cluster with a remote shared folder ships code with --py-files at submit time.
        return
    data, digest = _package_zip()
    key = (id(spark.sparkContext), digest)
    if key in _shipped:
        return
    folder = Path(root.removeprefix("file:")) / "pyfiles"
    target = folder / f"ridelake-{digest}.zip"
    if not target.exists():
        folder.mkdir(parents=True, exist_ok=True)
        partial = folder / f".ridelake-{digest}.zip.part"
        partial.write_bytes(data)
        partial.replace(target)
    spark.sparkContext.addPyFile(str(target))
    _shipped.add(key)

"""Make the package importable in Spark's Python workers.

Steps that run Python on executors (Arrow decoding, a few vectorized helpers) need
``snapdock`` on every worker. When it is installed in the workers' environment
nothing happens; otherwise the package is zipped once per SparkContext and
distributed with ``addPyFile``.
"""

from __future__ import annotations

import os
import sysconfig
import tempfile
import threading
import zipfile

from pyspark.sql import SparkSession

_lock = threading.Lock()
_shipped: set[str] = set()


def _package_root() -> str:
    return os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _installed() -> bool:
    root = _package_root()
    paths = {sysconfig.get_paths().get(k) for k in ("purelib", "platlib")}
    return any(p and os.path.abspath(root).startswith(os.path.abspath(p)) for p in paths)


def ship(spark: SparkSession) -> None:
    """Distribute the package to the session's executors, once per SparkContext."""
    if _installed():
        return
    sc = spark.sparkContext
    key = sc.applicationId
    with _lock:
        if key in _shipped:
            return
        root = _package_root()
        out_dir = tempfile.mkdtemp(prefix="snapdock-pkg-")
        archive = os.path.join(out_dir, "snapdock.zip")
        with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
            for folder, _, files in os.walk(root):
                if "__pycache__" in folder:
                    continue
                for name in files:
                    if name.endswith((".py", ".sql")):
                        full = os.path.join(folder, name)
                        zf.write(full, os.path.relpath(full, os.path.dirname(root)))
        sc.addPyFile(archive)
        _shipped.add(key)

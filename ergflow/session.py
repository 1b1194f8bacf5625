"""Session-level helpers: where jobs may write intermediate and demo datasets."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written datasets and lineage cuts go there, never to a machine-local temporary
    folder. The setting is read from the session; the library does not choose one.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    # One form of address, scheme://..., that Spark and other readers all take.
    root = re.sub(r"^(\w+):/+(?=[^/])", r"\1:///", root) if re.match(r"\w+:/(?!/[^/])", root) else root
    return (f"file://{root}" if root.startswith("/") else root).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/ergflow/{name}-{uuid.uuid4().hex[:12]}"

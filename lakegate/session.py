"""Session helpers: a Spark session for command-line runs and a shared work folder.

Jobs that write (pipelines, stores, streams) write under the folder that the
cluster names in ``spark.checkpoint.dir``, so every executor and a restarted
driver see the same files.  The setting is read from the session; it is
never replaced.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; the warehouse, which is shared too, where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/lakegate/{name}-{uuid.uuid4().hex[:12]}"


def side_by_side(work: Callable[[Any], Any], items: Iterable[Any]) -> list[Any]:
    """``work`` of a few items, in their order, with the Spark jobs of all submitted at once.

    For independent jobs, such as one per table, that would leave executors
    idle one after the other.  All end before an error of one is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max(1, len(items))) as pool:
        running = [pool.submit(inheritable_thread_target(work), item) for item in items]
    return [r.result() for r in running]


def local_session(app: str = "lakegate", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )

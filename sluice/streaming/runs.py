"""Run identity: run ids, run-scoped table names and checkpoint locations.

Each launch of an ingest is a run.  Its id is ``sy`` plus the launch time in
epoch milliseconds, fixed once at start-up; the run's table and its streaming
checkpoint are both derived from that id, so a table and its checkpoint live
and die together.  Replacing a table takes a new checkpoint.
"""

from __future__ import annotations

import threading
import time
import uuid

from pyspark.sql import SparkSession

RUN_PREFIX = "sy"
DEFAULT_DB = "test"


_last_launch = 0
_launch_lock = threading.Lock()


def new_run_id(launch_ms: int | None = None) -> str:
    """``sy<epoch millis>`` for a launch now (or at ``launch_ms``).

    Launches from one process get strictly increasing ids, so two runs
    started within the same millisecond still get tables of their own.
    """
    global _last_launch
    if launch_ms is not None:
        return f"{RUN_PREFIX}{int(launch_ms)}"
    with _launch_lock:
        _last_launch = max(int(time.time() * 1000), _last_launch + 1)
        return f"{RUN_PREFIX}{_last_launch}"


def run_table(run_id: str, db: str = DEFAULT_DB) -> str:
    return f"{db}.{run_id}"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the session does not name one, a ``_checkpoints`` folder under the
    session's warehouse directory is set as the checkpoint directory, so
    checkpoints always sit on the same shared storage as the tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir() or root
    return root


def run_checkpoint(spark: SparkSession, table: str, incarnation: str | None = None) -> str:
    """Checkpoint folder of a run's table; a new ``incarnation`` for a replaced table."""
    name = table.replace("`", "")
    suffix = incarnation or "0"
    return f"{checkpoint_root(spark).rstrip('/')}/{name}/{suffix}"


def fresh_incarnation() -> str:
    return f"{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"


def fresh_table_name(table: str) -> str:
    """``table`` with a suffix that no earlier launch used.

    A replay never writes to a table of an earlier launch. The catalog alone cannot tell which
    names are free: the folders of tables outlive a catalog that is kept in memory.
    """
    return f"{table}_{fresh_incarnation().replace('-', '_')}"

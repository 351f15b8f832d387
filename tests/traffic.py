"""Helpers for collecting shuffle and output metrics from the Spark event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class IOMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0


def event_log_settings(log_dir: Path) -> dict[str, str]:
    """Return Spark config for a single uncompressed event log, excluding query plans, which would dominate its size."""
    plan_events = (
        "SQLExecutionStart",
        "SQLAdaptiveExecutionUpdate",
        "SQLAdaptiveSQLMetricUpdates",
    )
    excluded_patterns = ",".join(
        f"org.apache.spark.sql.execution.ui.SparkListener{event}"
        for event in plan_events
    )
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": excluded_patterns,
    }


@contextmanager
def traffic(spark: SparkSession) -> Iterator[IOMetrics]:
    """Yield I/O totals for the tasks that run inside the ``with`` block. The totals are populated on exit."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob(
        f"{spark.sparkContext.applicationId}*"
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    totals = IOMetrics()
    listener_bus.waitUntilEmpty()
    with log_path.open("rb") as log_file:
        log_file.seek(log_path.stat().st_size)
        yield totals
        listener_bus.waitUntilEmpty()
        task_end_events = (
            json.loads(line)
            for line in log_file
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        )
        for metrics in filter(
            None, (event.get("Task Metrics") for event in task_end_events)
        ):
            totals.shuffled_bytes += metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
            totals.shuffled_rows += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            totals.written_rows += metrics["Output Metrics"]["Records Written"]

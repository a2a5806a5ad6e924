"""Collect execution metrics for a block of code from Spark's event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    records_read: int = 0
    records_shuffled: int = 0
    most_records_to_a_task: int = 0
    plans: list[str] = field(default_factory=list)


@contextmanager
def measured(spark: SparkSession, log_dir: Path) -> Iterator[ExecutionMetrics]:
    """Log Spark events to a new directory while the block runs. The yielded metrics are populated on exit."""
    log_dir.mkdir(parents=True)
    jvm = spark._jvm
    sc = spark._jsc.sc()
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().split("\n")[:-1]):
        if task_metrics := event.get("Task Metrics"):
            metrics.records_read += task_metrics["Input Metrics"]["Records Read"]
            metrics.records_shuffled += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            shuffle_records_read = task_metrics["Shuffle Read Metrics"][
                "Total Records Read"
            ]
            metrics.most_records_to_a_task = max(
                metrics.most_records_to_a_task, shuffle_records_read
            )
        if "physicalPlanDescription" in event:
            metrics.plans.append(event["physicalPlanDescription"])

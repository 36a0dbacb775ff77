"""Run jobs in a separate Spark process and read task metrics from its event log."""

from __future__ import annotations

import json
import multiprocessing
from collections import defaultdict
from collections.abc import Callable, Mapping
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

from pyspark.sql import SparkSession

from tickerloom.session import build_session

Job = Callable[[SparkSession], object]

_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def collect_task_metrics(
    jobs: Mapping[str, Job], settings: Mapping[str, str], work_dir: Path
) -> dict[str, list[list[dict]]]:
    """Run the jobs with auto-broadcast joins disabled and return task metrics by job and stage."""
    (work_dir / "events").mkdir()
    dir_settings = {
        "spark.eventLog.dir": str(work_dir / "events"),
        "spark.checkpoint.dir": str(work_dir),
    }
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        pool.submit(_run_jobs, jobs, {**_SETTINGS, **dir_settings, **settings}).result()

    job_by_stage = {}
    metrics = {name: defaultdict(list) for name in jobs}
    (event_log,) = (work_dir / "events").glob("local-*")
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"]["job"]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics[job_by_stage[event["Stage ID"]]][event["Stage ID"]].append(
                event["Task Metrics"]
            )
    return {
        name: list(stage_metrics.values()) for name, stage_metrics in metrics.items()
    }


def _run_jobs(jobs: Mapping[str, Job], settings: Mapping[str, str]) -> None:
    spark = build_session("local[8]", settings)
    try:
        for name, job in jobs.items():
            spark.sparkContext.setLocalProperty("job", name)
            job(spark)
    finally:
        spark.stop()

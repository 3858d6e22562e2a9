"""Resumable execution of multi-step pipelines."""

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from carelens.sources.storage import exists, list_partition_values, stage_scope, touch

log = logging.getLogger(__name__)


def run_resumably(
    spark: SparkSession,
    steps: Mapping[str, Callable[[], object]],
    runs_dir: str,
    arguments: Sequence[object],
    stop_after: str | None = None,
) -> list[str]:
    """Run the pending steps through `stop_after`, and return the names of the steps executed.

    Each step must overwrite its outputs; a completion marker is written after it succeeds. Only the latest run is
    resumed, and only if it is incomplete and had the same `arguments`. Earlier runs' outputs may have been overwritten.
    """
    if stop_after not in (None, *steps):
        raise ValueError(f"stop_after must be one of {list(steps)}, not {stop_after!r}")
    args_hash = hashlib.sha256(repr(list(map(str, arguments))).encode()).hexdigest()[
        :16
    ]
    latest_run = max(map(int, list_partition_values(spark, runs_dir, "run")), default=0)
    marker_dir = f"{runs_dir}/run={latest_run}/{args_hash}"
    if not exists(spark, marker_dir) or exists(
        spark, f"{marker_dir}/{list(steps)[-1]}"
    ):
        marker_dir = f"{runs_dir}/run={latest_run + 1}/{args_hash}"
        touch(spark, f"{marker_dir}/started")

    executed_steps = []
    for name, step in steps.items():
        if not exists(spark, f"{marker_dir}/{name}"):
            log.info("Running step %s", name)
            with stage_scope():
                step()
            touch(spark, f"{marker_dir}/{name}")
            executed_steps.append(name)
        if name == stop_after:
            break
    return executed_steps

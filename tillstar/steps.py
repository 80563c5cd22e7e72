"""Helpers for running job steps concurrently and retrying them on failure."""

import logging
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_RETRIES = 2

log = logging.getLogger(__name__)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]]
) -> dict[str, T]:
    """Run independent steps concurrently, so one step's straggler tasks do not leave the cluster idle.

    Waits for all steps before returning or raising, so a retry never races an earlier attempt.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}


def run_with_retries(
    step: Callable[[], T], retries: int = MAX_RETRIES, pause_seconds: float = 0
) -> T:
    """Run an idempotent step, retrying up to `retries` times on failure."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except Exception as error:
            log.warning("attempt %d of %d failed: %s", attempt, retries + 1, error)
            time.sleep(pause_seconds)
    return step()

"""Isolate the batches that cause a step to fail so that the remaining batches can complete."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame

_MESSAGE_LINES = 2

_logger = logging.getLogger(__name__)


def isolate_failures(
    batches: DataFrame,
    process: Callable[[DataFrame], object],
    order_by: Sequence[str] = (),
    threads: int = 1,
) -> dict[int, str]:
    """Run ``process`` on ``batches`` and return the errors of failed batches, keyed by batch ID.

    All batches are first processed together. On failure they are recursively bisected and retried,
    so ``process`` must be idempotent. A batch is only marked as failed after it fails a retry on
    its own. Subsets run in ``order_by`` order, unless multiple ``threads`` run them concurrently.
    """

    def try_batches(ids: list[int], threads: int) -> dict[int, str]:
        try:
            process(batches.where(f"batch_id IN ({','.join(map(str, ids))})"))
        except Exception as error:
            if len(ids) > 1:
                return bisect_batches(ids, threads)
            message = " ".join(str(error).strip().splitlines()[:_MESSAGE_LINES])
            _logger.warning("batch %d is given up: %s", ids[0], message)
            return {ids[0]: f"{type(error).__name__}: {message}"}
        return {}

    def bisect_batches(ids: list[int], threads: int) -> dict[int, str]:
        left_ids = ids[: len(ids) // 2]
        right_ids = ids[len(ids) // 2 :]
        if threads < 2:
            return try_batches(left_ids, 1) | try_batches(right_ids, 1)
        with ThreadPoolExecutor(1) as pool:
            right_future = pool.submit(try_batches, right_ids, threads // 2)
            return try_batches(left_ids, threads // 2) | right_future.result()

    try:
        process(batches)
    except Exception:
        ids = [
            row.batch_id
            for row in batches.orderBy(*order_by, "batch_id")[["batch_id"]].collect()
        ]
        if not ids:
            raise
    else:
        return {}
    return bisect_batches(ids, threads) if len(ids) > 1 else try_batches(ids, 1)


def with_errors(
    batches: DataFrame, errors: Mapping[int, str], name: str = "error"
) -> DataFrame:
    """Add a column containing each batch's error message, or null if it has none."""
    schema = pa.schema({"batch_id": pa.int64(), name: pa.string()})
    error_table = pa.table([[*errors], [*errors.values()]], schema=schema)
    return batches.join(
        batches.sparkSession.createDataFrame(error_table), "batch_id", "left"
    )

"""Anomaly detection against a baseline that excludes earlier anomalies.

Whether a point enters the baseline depends on every earlier result, which a window function cannot
express, so each task scans its points sequentially. A series too long for one task is split into
slices that are scanned in parallel, each starting from the previous slice's end state. Those states
are found by fixed-point iteration: the effect of the initial state fades within a few points, so
the second pass usually confirms the first. Passes repeat until convergence, so the result is exact.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, lag, lead, lit, struct, when

from batchward.functions.numeric import LIMIT_TOLERANCE_FACTOR
from batchward.operators.anomalies import DEFAULT_BASELINE, Baseline
from batchward.operators.series import SLICE, SlicedSeries, slice_series
from batchward.workspace import checkpoint_eagerly

_STATE_TYPE = "struct<accepted: array<double>, streak: array<double>>"
_RESULT_SCHEMA = (
    f"baseline_mean double, is_anomaly boolean, new_level boolean, _end {_STATE_TYPE}"
)


def detect_clean_baseline_anomalies(
    points: DataFrame,
    series_cols: Sequence[str],
    order_cols: Sequence[str],
    baseline: Baseline = DEFAULT_BASELINE,
    level_shift_length: int = 3,
) -> DataFrame:
    """Add ``baseline_mean``, ``is_anomaly`` and ``new_level`` for each finite ``metric_value``.

    Anomalies are excluded from the baseline, but ``level_shift_length`` consecutive anomalies count
    as a level shift and replace the entire baseline.
    """
    sliced = slice_series(points, series_cols, order_cols)
    scanner = _make_slice_scanner(
        baseline.length, baseline.min_length, baseline.sigmas, level_shift_length
    )

    def scan_slices(df: DataFrame, start_states: DataFrame | None) -> DataFrame:
        if start_states is None:
            df = df.withColumn("_start", lit(None).cast(_STATE_TYPE))
        else:
            df = sliced.with_slice_facts(df, start_states)
        slice_window = sliced.within_slice()
        # Avoid null states, because Arrow takes quadratic time to write a long run of null arrays.
        empty_state = struct(array(), array()).cast(_STATE_TYPE)
        is_first = lag(lit(False), 1, True).over(slice_window)
        marked_df = df.withColumns(
            {
                "_start": coalesce(when(is_first, col("_start")), empty_state),
                "_is_first": is_first,
                "_is_last": lead(lit(False), 1, True).over(slice_window),
            }
        ).sortWithinPartitions(*series_cols, SLICE, *order_cols)
        return marked_df.mapInArrow(
            scanner, f"{marked_df.schema.toDDL()}, {_RESULT_SCHEMA}"
        )

    start_states = (
        None if sliced.long_rows is None else _resolve_start_states(sliced, scan_slices)
    )
    flagged_df = scan_slices(sliced.rows, start_states)
    return flagged_df.select(
        *points.columns, "baseline_mean", "is_anomaly", "new_level"
    )


def _resolve_start_states(
    sliced: SlicedSeries,
    scan_slices: Callable[[DataFrame, DataFrame | None], DataFrame],
) -> DataFrame:
    """Iterate slice start states to convergence; each pass fixes at least one more per series."""
    series_window = Window.partitionBy(*sliced.series).orderBy(SLICE)
    start_states = None
    while True:
        updated_states = checkpoint_eagerly(
            scan_slices(sliced.long_rows, start_states)
            .where("_is_last")
            .select(
                *sliced.series, SLICE, lag("_end").over(series_window).alias("_start")
            )
        )
        if (
            start_states is not None
            and updated_states.exceptAll(start_states).isEmpty()
        ):
            return start_states
        start_states = updated_states


def _make_slice_scanner(
    length: int, min_length: int, sigmas: float, level_shift_length: int
):
    """Build the ``mapInArrow`` function as a closure, so executors do not need this package."""
    z_threshold = sigmas * LIMIT_TOLERANCE_FACTOR
    values_type = pa.list_(pa.float64())
    state_type = pa.struct({"accepted": values_type, "streak": values_type})

    def scan_values(values: list[float], state: dict, results: list[tuple]) -> dict:
        """Scan a series' next ``values``, append to ``results`` and return the updated state."""
        accepted = deque(state["accepted"], length)
        streak = state["streak"]
        for value in values:
            count = len(accepted)
            mean = math.nan
            is_anomaly = False
            if count >= min_length:
                is_constant = accepted.count(accepted[0]) == count
                mean = accepted[0] if is_constant else sum(accepted) / count
                stddev = math.dist(accepted, (mean,) * count) / math.sqrt(count)
                is_anomaly = abs(value - mean) > z_threshold * stddev
            streak = [*streak, value] if is_anomaly else []
            is_level_shift = len(streak) == level_shift_length
            if is_level_shift:
                accepted, streak = deque(streak, length), []
            elif not is_anomaly:
                accepted.append(value)
            results.append((mean, is_anomaly, is_level_shift))
        return {"accepted": list(accepted), "streak": streak}

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = {"accepted": [], "streak": []}
        for batch in batches:
            is_first, is_last = (
                np.asarray(batch[name]) for name in ("_is_first", "_is_last")
            )
            # A slice can span batches, so the first segment resumes the previous batch's state.
            segments = np.split(
                batch["metric_value"].to_numpy(), np.flatnonzero(is_first)
            )
            start_states = [state, *batch["_start"].filter(is_first).to_pylist()]
            results, end_states = [], []
            for segment, start_state in zip(segments, start_states, strict=True):
                state = scan_values(segment.tolist(), start_state, results)
                end_states.append(state)

            mean, is_anomaly, is_level_shift = np.array(results).reshape(-1, 3).T
            segment_indices = pa.array(is_first.cumsum(), mask=~is_last)
            result_cols = {
                "baseline_mean": pa.array(mean, from_pandas=True),
                "is_anomaly": pa.array(is_anomaly > 0),
                "new_level": pa.array(is_level_shift > 0),
                "_end": pa.array(end_states, state_type).take(segment_indices),
            }
            yield pa.record_batch(
                [*batch.columns, *result_cols.values()],
                [*batch.schema.names, *result_cols],
            )

    return scan_partition

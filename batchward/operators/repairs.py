"""The five repair types. Statistics and keys are always scoped to a single batch.

A repair builds a ``RepairEffect`` without applying it, so the same definition can be used to
repair rows, audit a chain of repairs, and preview a repair's impact.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit

from batchward.functions import cells, numeric
from batchward.functions.text import strict_cast
from batchward.operators import statistics
from batchward.operators.joins import with_batch_stats
from batchward.operators.keys import is_retained_row, mark_duplicates
from batchward.sources.tables import require_columns

# Supported variants for each repair type; the first is the default.
VARIANTS = {
    "fill_nulls": ("mean", "median", "mode", "constant"),
    "remove_negatives": ("remove", "absolute", "zero"),
    "deduplicate": ("first", "last"),
    "filter_outliers": ("iqr", "zscore"),
}

# Default outlier thresholds, in interquartile ranges and in standard deviations.
OUTLIER_THRESHOLDS = {"iqr": 1.5, "zscore": 3.0}


@dataclass(frozen=True, eq=False)
class RepairEffect:
    """An unapplied repair, as expressions over ``rows`` (the input joined with its statistics).

    ``keep`` is the row filter, ``values`` maps columns to their new values, and ``notes`` holds
    annotation columns.
    """

    rows: DataFrame
    keep: Column = field(default_factory=lambda: lit(True))
    values: Mapping[str, Column] = field(default_factory=dict)
    notes: Mapping[str, Column] = field(default_factory=dict)

    def drops(self) -> Column:
        """Return whether the row is dropped; never null."""
        return ~coalesce(self.keep, lit(False))

    def value_after(self, column: str) -> Column:
        """Return the value of ``column`` after the repair."""
        return self.values.get(column, col(column))

    def changes(self, column: str) -> Column:
        """Return whether the row is retained and ``column`` is modified; never null."""
        return ~self.drops() & cells.is_distinct_from(
            col(column), self.value_after(column)
        )

    def result(self, columns: Sequence[str], notes: Mapping[str, Column]) -> DataFrame:
        """Return the retained rows with their new values, adding or replacing ``notes`` columns."""
        projection = {name: self.value_after(name) for name in columns} | dict(notes)
        return self.rows.where(self.keep).select(
            [c.alias(name) for name, c in projection.items()]
        )


class Repair(ABC):
    """Base class for repairs. Input rows must have a ``batch_id`` and a unique ``row_id``."""

    @abstractmethod
    def effect(self, df: DataFrame) -> RepairEffect:
        """Compute the required statistics and return the repair's effect without applying it."""

    def apply(self, df: DataFrame, annotate: bool = False) -> DataFrame:
        """Return the repaired rows, appending annotation columns if ``annotate`` is set."""
        effect = self.effect(df)
        return effect.result(df.columns, effect.notes if annotate else {})


def _require_variant(fix_type: str, variant: str) -> None:
    if variant not in VARIANTS[fix_type]:
        raise ValueError(
            f"{fix_type} offers {', '.join(VARIANTS[fix_type])}, not {variant!r}"
        )


def _build_update_effect(df: DataFrame, values: Mapping[str, Column]) -> RepairEffect:
    notes = {
        f"{name}_changed": cells.is_distinct_from(col(name), new)
        for name, new in values.items()
    }
    return RepairEffect(df, values=values, notes=notes)


@dataclass(frozen=True)
class FillNulls(Repair):
    """Replace nulls and NaN with the batch's mean, median or mode, or with ``constants``.

    Statistics use finite values only; if a batch has none, its missing values are left unfilled.
    Annotations: ``<column>_changed``.
    """

    columns: Sequence[str]
    strategy: str = "mean"
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require_variant("fill_nulls", self.strategy)
        if self.strategy == "constant" and None in map(
            self.constants.get, self.columns
        ):
            raise ValueError("the constant strategy needs a constant for every column")

    def effect(self, df: DataFrame) -> RepairEffect:
        require_columns(df, self.columns)
        if self.strategy == "constant":
            fill_values = {name: lit(self.constants[name]) for name in self.columns}
        else:
            df = with_batch_stats(df, self._fill_values(df))
            fill_values = {name: col(f"_fill_{name}") for name in self.columns}
        return _build_update_effect(
            df,
            {
                n: cells.fill_missing(col(n), df.schema[n].dataType, fill)
                for n, fill in fill_values.items()
            },
        )

    def _fill_values(self, df: DataFrame) -> DataFrame:
        values = {
            f"_fill_{name}": cells.valid_or_null(col(name), df.schema[name].dataType)
            for name in self.columns
        }
        if self.strategy == "mode":
            mode_dfs = [
                statistics.compute_modes(df, v).toDF("batch_id", n)
                for n, v in values.items()
            ]
            return reduce(lambda a, b: a.join(b, "batch_id", "full"), mode_dfs)
        agg_fn = (
            numeric.mean if self.strategy == "mean" else statistics.estimated_median
        )
        return df.groupBy("batch_id").agg(
            *[agg_fn(v).alias(name) for name, v in values.items()]
        )


@dataclass(frozen=True)
class RemoveNegatives(Repair):
    """Drop rows with a negative or null value, or set negatives to their absolute value or zero.

    Annotations: ``<column>_changed``, unless the action is ``remove``.
    """

    columns: Sequence[str]
    action: str = "remove"
    keep_nulls: bool = False

    def __post_init__(self) -> None:
        _require_variant("remove_negatives", self.action)

    def effect(self, df: DataFrame) -> RepairEffect:
        require_columns(df, self.columns)
        if self.action == "remove":
            conditions = [cells.is_not_negative(col(name)) for name in self.columns]
            keep = reduce(lambda a, b: a & b, conditions)
            return RepairEffect(
                df, coalesce(keep, lit(True)) if self.keep_nulls else keep
            )
        repair_fn = (
            cells.made_absolute if self.action == "absolute" else cells.made_zero
        )
        return _build_update_effect(
            df, {n: repair_fn(col(n), df.schema[n].dataType) for n in self.columns}
        )


@dataclass(frozen=True)
class Deduplicate(Repair):
    """Keep the first or last row by ``row_id`` for each key in a batch, using null-safe equality.

    Set ``reused`` if several jobs will read the result.
    Annotations: ``copies``, the number of input rows with the retained row's key.
    """

    key_columns: Sequence[str]
    keep: str = "first"
    reused: bool = False

    def __post_init__(self) -> None:
        _require_variant("deduplicate", self.keep)
        if not self.key_columns:
            raise ValueError(
                "deduplicate needs key columns, or it would keep one row per batch"
            )

    def effect(self, df: DataFrame) -> RepairEffect:
        require_columns(df, self.key_columns)
        keys = [col(name) for name in self.key_columns]
        marked_df = mark_duplicates(
            df, keys, keep_last=self.keep == "last", reused=self.reused
        )
        return RepairEffect(
            marked_df, is_retained_row(), notes={"copies": col("copies")}
        )


@dataclass(frozen=True)
class FilterOutliers(Repair):
    """Keep the rows whose value is finite and within the batch's outlier bounds.

    Annotations: ``q1`` and ``q3`` for ``iqr``; ``batch_mean`` and ``batch_stddev`` for ``zscore``.
    """

    column: str
    method: str = "iqr"
    threshold: float | None = None

    def __post_init__(self) -> None:
        _require_variant("filter_outliers", self.method)
        if self.threshold is not None and not 0 <= self.threshold < float("inf"):
            raise ValueError("the threshold must be finite and not negative")

    def effect(self, df: DataFrame) -> RepairEffect:
        require_columns(df, [self.column])
        value = numeric.finite_or_null(col(self.column).cast("double"))
        threshold = (
            OUTLIER_THRESHOLDS[self.method]
            if self.threshold is None
            else self.threshold
        )
        if self.method == "iqr":
            stats_df = statistics.compute_percentiles(df, value, {"q1": 25, "q3": 75})
            stat_names, bounds_fn = ("q1", "q3"), numeric.quartile_fences
        else:
            stats_df = statistics.compute_moments(df, value)
            stat_names, bounds_fn = ("batch_mean", "batch_stddev"), numeric.sigma_fences
        notes = {name: col(name) for name in stat_names}
        keep = value.between(*bounds_fn(*notes.values(), threshold))
        return RepairEffect(
            with_batch_stats(df, stats_df.select("batch_id", *stat_names)),
            keep,
            notes=notes,
        )


@dataclass(frozen=True)
class TypeCast(Repair):
    """Cast columns to ``types``; values that cannot be cast become null instead of raising.

    Annotations: ``<column>_failed``.
    """

    types: Mapping[str, str]

    def effect(self, df: DataFrame) -> RepairEffect:
        require_columns(df, self.types)
        values = {
            n: strict_cast(col(n).cast("string"), dtype)
            for n, dtype in self.types.items()
        }
        notes = {
            f"{n}_failed": col(n).isNotNull() & new.isNull()
            for n, new in values.items()
        }
        return RepairEffect(df, values=values, notes=notes)

    def failure_counts(self, annotated_df: DataFrame) -> DataFrame:
        """Count ``failed_casts`` per batch and column from this repair's annotated output."""
        counts = [count_if(f"{name}_failed").alias(name) for name in self.types]
        counts_df = annotated_df.groupBy("batch_id").agg(*counts)
        return counts_df.unpivot(
            "batch_id", list(self.types), "column_name", "failed_casts"
        )

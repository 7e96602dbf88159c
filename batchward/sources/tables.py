"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import NumericType, StructType

FIX_TYPE = (
    "struct<fix_type: string, column_name: string, strategy: string, fill_value: double,"
    " negative_action: string, key_columns: array<string>, keep_which: string,"
    " outlier_method: string, threshold: double, to_type: string>"
)


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, columns: Iterable[str], input_name: str = "the input"
) -> None:
    """Fail fast if ``df`` is missing any of ``columns``."""
    missing = [name for name in dict.fromkeys(columns) if name not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )


def get_measure_columns(schema: StructType) -> list[str]:
    """Return the names of the numeric columns, excluding ID columns."""
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, NumericType) and not field.name.endswith("_id")
    ]


@dataclass(frozen=True)
class Table:
    """An input table definition with typed ``columns``, of which ``optional`` ones may be absent.

    ``arrival_order`` names a non-null column whose value is greater for rows that arrived later.
    """

    name: str
    columns: dict[str, str]
    arrival_order: str
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The declared schema as DDL."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def only(self, *names: str) -> "Table":
        """Return a copy that declares only the given columns and the ``arrival_order`` column."""
        selected_columns = {
            n: t for n, t in self.columns.items() if n in (*names, self.arrival_order)
        }
        return replace(self, columns=selected_columns)

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read with the inferred schema, so a missing required column fails instead of being null."""
        df = spark.read.parquet(self.path(data_dir))
        required_columns = [name for name in self.columns if name not in self.optional]
        require_columns(df, required_columns, self.name)
        return df


LANDED_ORDERS = Table(
    "landed_orders",
    {
        "row_id": "bigint",
        "batch_id": "bigint",
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_total": "double",
        "order_date": "timestamp_ntz",
        "item_count": "int",
        "payment_method": "string",
        "shipping_fee": "string",
        "ship_date": "string",
        "note": "string",
    },
    arrival_order="row_id",
    optional=("item_count", "payment_method", "shipping_fee", "ship_date", "note"),
)

# Allowed target types for order columns delivered as strings. The first is the default.
PERMITTED_CASTS = {"shipping_fee": ("decimal(10,2)", "double"), "ship_date": ("date",)}
TEXT_COLUMN_TYPES = {name: types[0] for name, types in PERMITTED_CASTS.items()}

ORDER_BATCHES = Table(
    "order_batches",
    {
        "batch_id": "bigint",
        "feed": "string",
        "arrived_at": "timestamp_ntz",
        "input_path": "string",
        "output_path": "string",
    },
    arrival_order="arrived_at",
    optional=("output_path",),
)

DELIVERY_FILES = Table(
    "delivery_files",
    {
        "file_id": "bigint",
        "batch_id": "bigint",
        "subfolder": "string",
        "first_row_id": "bigint",
        "last_row_id": "bigint",
        "file_columns": (
            "array<struct<column_name: string, data_type: string, constant_value: string>>"
        ),
    },
    arrival_order="file_id",
    optional=("subfolder", "first_row_id", "last_row_id"),
)

QUALITY_RULES = Table(
    "quality_rules",
    {
        "rule_id": "bigint",
        "feed": "string",
        "kind": "string",
        "column_name": "string",
        "bound": "double",
        "threshold": "double",
    },
    arrival_order="rule_id",
)

FIX_REQUESTS = Table(
    "fix_requests",
    {
        "request_id": "bigint",
        "batch_id": "bigint",
        "requested_at": "timestamp_ntz",
        "fix": FIX_TYPE,
    },
    arrival_order="requested_at",
)

BATCH_DIAGNOSES = Table(
    "batch_diagnoses",
    {
        "response_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        "diagnosis": "string",
    },
    arrival_order="received_at",
)

PAST_RUNS = Table(
    "past_runs",
    {
        "run_id": "bigint",
        "dataset_id": "bigint",
        "started_at": "timestamp_ntz",
        "input_path": "string",
        "summary_json": "string",
    },
    arrival_order="run_id",
)

RUN_DIAGNOSES = Table(
    "run_diagnoses",
    {
        "response_id": "bigint",
        "run_id": "bigint",
        "received_at": "timestamp_ntz",
        "diagnosis": "string",
        "reviewed_cause": "string",
    },
    arrival_order="received_at",
    optional=("reviewed_cause",),
)

INCIDENT_WRITES = Table(
    "incident_writes",
    {
        "write_id": "bigint",
        "incident_id": "string",
        "incident_at": "timestamp_ntz",
        "outcome": "string",
        "dataset_id": "bigint",
        "root_cause": "string",
        "severity": "string",
        "action_taken": "string",
        "fix_type": "string",
        "confidence_score": "double",
    },
    arrival_order="write_id",
)

METRIC_HISTORY = Table(
    "metric_history",
    {
        "point_id": "bigint",
        "dataset_id": "bigint",
        "metric": "string",
        "measured_at": "timestamp_ntz",
        "metric_value": "double",
        "reviewed_anomaly": "boolean",
    },
    arrival_order="point_id",
    optional=("reviewed_anomaly",),
)

# Each entry is (child table, foreign key column, parent table).
FOREIGN_KEYS = (
    (LANDED_ORDERS, "batch_id", ORDER_BATCHES),
    (FIX_REQUESTS, "batch_id", ORDER_BATCHES),
    (BATCH_DIAGNOSES, "batch_id", ORDER_BATCHES),
    (QUALITY_RULES, "feed", ORDER_BATCHES),
    (RUN_DIAGNOSES, "run_id", PAST_RUNS),
)


def read_orders_and_batches(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the ``landed_orders`` and ``order_batches`` tables."""
    return LANDED_ORDERS.read(spark, data_dir), ORDER_BATCHES.read(spark, data_dir)


def read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read past runs, partitioned so their summaries are parsed in parallel."""
    # Partition by a hash: a join would reuse a shuffle on run_id and could not split skewed keys.
    return _repartition_if_small(PAST_RUNS.read(spark, data_dir), xxhash64("run_id"))


def read_run_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read run diagnoses, partitioned so their text is parsed in parallel."""
    return _repartition_if_small(
        RUN_DIAGNOSES.read(spark, data_dir), col("response_id")
    )


def _repartition_if_small(df: DataFrame, partition_key: Column) -> DataFrame:
    """Repartition ``df`` only if it has so few partitions that most cores would be idle.

    JSON compresses so well that even a few small files can be expensive to parse.
    """
    num_partitions = df.rdd.getNumPartitions()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, partition_key)
        if 2 * num_partitions < parallelism
        else df
    )

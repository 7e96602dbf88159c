"""Reports on the history of data quality runs."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    get,
    inline,
    last,
    lit,
    product,
    row_number,
    size,
    struct,
    unix_date,
    when,
)

from batchward import settings
from batchward.functions.temporal import (
    hours_between,
    truncate_to_period,
    seconds_between,
)
from batchward.operators.joins import with_group_stats
from batchward.operators.series import (
    with_forward_fill,
    with_rolling_aggregates,
    with_running_totals,
)
from batchward.operators.summaries import (
    GATE_DIAGNOSE,
    GATE_SUCCESS,
    parse_summaries,
    filter_runs_to_diagnose,
    with_breaches,
)
from batchward.workspace import checkpoint_eagerly


def failing_rules(runs: DataFrame) -> DataFrame:
    """Explode each run's summary into one row per failed or anomalous entry."""
    breaches_df = with_breaches(runs).select("*", inline("breaches"))
    return breaches_df.select(
        "run_id",
        "entry_no",
        "dataset_id",
        "started_at",
        "rule_name",
        "outcome",
        "actual_value",
    )


def _with_breached_rules(runs: DataFrame) -> DataFrame:
    return with_breaches(runs).withColumn(
        "tripped", array_distinct("breaches.rule_name")
    )


def rank_breached_rules(runs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` rules per dataset, ranked by the number of runs that breach them."""
    # Append a null rule name to every run so the same scan also yields the total run count.
    rule_names = array_append("tripped", lit(None).cast("string"))
    is_rule = col("rule_name").isNotNull()
    rank_window = Window.partitionBy("dataset_id").orderBy(
        is_rule, desc("tripped_runs"), "rule_name"
    )
    total_runs = F.max("tripped_runs").over(Window.partitionBy("dataset_id"))
    return (
        _with_breached_rules(runs)
        .select("dataset_id", "started_at", explode(rule_names).alias("rule_name"))
        .groupBy("dataset_id", "rule_name")
        .agg(
            count("*").alias("tripped_runs"),
            F.max("started_at").alias("last_tripped_at"),
        )
        .withColumn("position", row_number().over(rank_window))
        .where(col("position") <= top_n + 1)
        .select(
            "dataset_id",
            (col("position") - 1).alias("place"),
            "rule_name",
            "tripped_runs",
            (col("tripped_runs") / total_runs).alias("trip_rate"),
            "last_tripped_at",
        )
        .where(is_rule)
    )


def build_weekly_scorecard(runs: DataFrame) -> DataFrame:
    """Compute each dataset's weekly clean run rate, alongside the previous calendar week's."""
    gate = col("gate")
    dataset_window = Window.partitionBy("dataset_id").orderBy(unix_date("week_start"))
    previous_week_window = dataset_window.rangeBetween(-7, -7)
    return (
        parse_summaries(runs)
        .groupBy(
            "dataset_id",
            truncate_to_period(col("started_at"), "week").alias("week_start"),
        )
        .agg(
            count("*").alias("runs"),
            count_if(gate == GATE_SUCCESS).alias("clean_runs"),
            count_if(gate == GATE_DIAGNOSE).alias("flagged_runs"),
            count_if(~gate.isin(GATE_SUCCESS, GATE_DIAGNOSE)).alias("broken_runs"),
        )
        .withColumn("clean_rate", col("clean_runs") / col("runs"))
        .withColumn(
            "previous_clean_rate", F.max("clean_rate").over(previous_week_window)
        )
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Find each dataset's streaks of consecutive unsuccessful runs and their time to recovery.

    Runs are grouped by the number of successful runs before them. The successful run that ends a
    streak falls in the same group, so one aggregation finds both the start and the recovery.
    """
    is_success = col("good") == 1
    success_flag = (col("gate") == GATE_SUCCESS).cast("int").alias("good")
    marked_df = parse_summaries(runs).select(
        "dataset_id", "started_at", "run_id", success_flag
    )
    first_run = F.min(struct("started_at", "run_id"))
    return (
        with_running_totals(
            marked_df, ["dataset_id"], ["started_at", "run_id"], ["good"]
        )
        .groupBy("dataset_id", (col("good_so_far") - col("good")).alias("stretch"))
        .agg(
            first_run["run_id"].alias("first_run_id"),
            first_run["started_at"].alias("began_at"),
            count_if(~is_success).alias("bad_runs"),
            F.max(when(is_success, col("started_at"))).alias("recovered_at"),
        )
        .where(col("bad_runs") > 0)
        .withColumn(
            "hours_to_recover", hours_between(col("began_at"), col("recovered_at"))
        )
        .drop("stretch")
    )


def find_schedule_gaps(runs: DataFrame) -> DataFrame:
    """Find gaps in which a dataset missed runs expected from its usual cadence.

    A run that never starts fails no rule and raises no alert. The cadence is the median interval
    between starts, and a run is missed once it is half an interval overdue. A gap with a null
    ``next_run_at`` extends to the end of the log. ``is_regular`` is false for a dataset with an
    irregular schedule: at least 25% of its intervals are shorter than 75% of the median.
    """
    starts_df = checkpoint_eagerly(runs.select("dataset_id", "started_at").distinct())
    previous_run_agg = {"last_run_at": last("started_at")}
    gaps_df = with_rolling_aggregates(
        starts_df, ["dataset_id"], ["started_at"], 1, previous_run_agg
    )
    gaps_df = checkpoint_eagerly(
        gaps_df.withColumnRenamed("started_at", "next_run_at").dropna()
    )
    gap_seconds = seconds_between(col("last_run_at"), col("next_run_at"))

    gap_counts_df = gaps_df.groupBy("dataset_id", gap_seconds.alias("gap")).count()
    cumulative_df = with_running_totals(
        gap_counts_df, ["dataset_id"], ["gap"], ["count"]
    )
    q1, median = (
        F.min(
            when(col("count_so_far") * denominator >= col("count_overall"), col("gap"))
        )
        for denominator in (4, 2)
    )
    cadence_df = cumulative_df.groupBy("dataset_id", "count_overall").agg(
        median.alias("usual_gap_seconds"), (q1 >= 0.75 * median).alias("is_regular")
    )

    log_end = lit(starts_df.agg(F.max("started_at").cast("string")).first()[0]).cast(
        "timestamp_ntz"
    )
    open_gaps_df = starts_df.groupBy("dataset_id").agg(
        F.max("started_at").alias("last_run_at")
    )
    all_gaps_df = open_gaps_df.unionByName(gaps_df, allowMissingColumns=True)
    gap_seconds = seconds_between(col("last_run_at"), coalesce("next_run_at", log_end))
    return (
        with_group_stats(
            all_gaps_df, cadence_df, "dataset_id", "count_overall", "last_run_at"
        )
        .withColumn("missed_runs", floor(gap_seconds / col("usual_gap_seconds") - 0.5))
        .where(col("missed_runs") > 0)
        .drop("count_overall")
    )


def find_preceding_anomalies(
    runs: DataFrame, anomalies: DataFrame, lookback_hours: float = 24
) -> DataFrame:
    """Match each failing run to its dataset's latest anomaly within ``lookback_hours``, if any.

    This as-of join uses a union and forward fill to avoid row fan-out on high-volume datasets.
    """
    anomaly = struct("metric", "measured_at", "metric_value", "history_mean").alias(
        "sign"
    )
    anomaly_events_df = anomalies.select(
        "dataset_id", col("measured_at").alias("moment"), "metric", anomaly
    )
    failing_runs_df = filter_runs_to_diagnose(runs).select(
        "dataset_id", "run_id", "started_at"
    )
    timeline_df = anomaly_events_df.unionByName(
        failing_runs_df.withColumn("moment", col("started_at")), True
    )
    # An anomaly has a null run_id, so it sorts before a run with the same timestamp.
    filled_df = with_forward_fill(
        timeline_df, ["dataset_id"], ["moment", "run_id", "metric"], "sign", "last"
    )

    lead_hours = hours_between(col("last.measured_at"), col("started_at"))
    return (
        filled_df.where(col("run_id").isNotNull())
        .withColumn("last", when(lead_hours <= lookback_hours, col("last")))
        .select(
            "run_id",
            "dataset_id",
            "started_at",
            "last.*",
            lead_hours.alias("lead_hours"),
        )
    )


def find_cofailure_sets(runs: DataFrame, min_support_percent: int = 1) -> DataFrame:
    """Find sets of two or more rules that are frequently breached together.

    A set must occur in at least ``min_support_percent`` percent of the runs with a breach.
    FP-growth finds sets of any size without enumerating each run's subsets. ``lift`` is the ratio
    of a set's observed support to its expected support if the breaches were independent.
    """
    breached_runs_df = _with_breached_rules(runs).where(size("breaches") > 0)
    transactions_df = checkpoint_eagerly(breached_runs_df.select("tripped"))
    breached_run_count = transactions_df.count()
    # Set the floating-point minSupport slightly low; the integer filter applies the exact cutoff.
    fp_growth = FPGrowth(
        itemsCol="tripped",
        minSupport=min_support_percent / 100 * 0.999,
        numPartitions=settings.shuffle_partitions(runs.sparkSession),
    )
    itemsets_df = checkpoint_eagerly(
        fp_growth.fit(transactions_df)
        .freqItemsets.where(
            col("freq") * 100 >= breached_run_count * min_support_percent
        )
        .select(
            array_sort("items").alias("rules"),
            col("freq").alias("runs"),
            (col("freq") / breached_run_count).alias("support"),
        )
    )
    rule_support_df = itemsets_df.where(size("rules") == 1).select(
        get("rules", 0).alias("rule"), col("support").alias("own_support")
    )
    return (
        itemsets_df.where(size("rules") > 1)
        .withColumn("rule", explode("rules"))
        .join(rule_support_df, "rule")
        .groupBy("rules", "runs", "support")
        .agg(product("own_support").alias("support_by_chance"))
        .select(
            array_join("rules", " & ").alias("rule_set"),
            size("rules").alias("set_size"),
            "runs",
            "support",
            (col("support") / col("support_by_chance")).alias("lift"),
        )
    )

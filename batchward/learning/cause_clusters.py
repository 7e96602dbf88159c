"""Cluster root causes that are worded differently but describe the same fault.

Two descriptions of one fault often have no words in common, while different faults share a system
name. Each word is therefore embedded by its context: the treatment of its incidents (action, fix
type and outcome), the affected datasets and the incident dates, each as a deviation from the
overall distribution. Words are weighted by their treatment deviation, so system names get almost
no weight. A cause's embedding is the normalized sum of its word vectors. K-means clusters the
distinct causes by direction, which avoids pairwise comparisons.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    from_json,
    greatest,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    row_number,
    signum,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from batchward.functions.temporal import to_day
from batchward.functions.text import distinct_words
from batchward.operators.joins import materialize_lookup_table, with_group_stats
from batchward.workspace import checkpoint_eagerly, checkpoint_with_total

# Context features are hashed into this many dimensions, regardless of dataset and date cardinality.
_DIMENSIONS = 512
_TREATMENT_DIMENSIONS = 64
# A word with this many context occurrences gets half weight; rare words are mostly noise.
_HALF_WEIGHT_OCCURRENCES = 30
_RESTARTS = 3
# Principal components below this fraction of the top component's variance do not separate faults.
_MIN_COMPONENT_STRENGTH = 0.25


def cluster_causes(
    incidents: DataFrame, num_clusters: int | None = None, max_clusters: int = 32
) -> DataFrame:
    """Return incidents with a non-null ``cause``, adding ``cluster_id`` and ``cluster_label``.

    The label is the cluster's most frequent cause. IDs start at 1, in descending order of size.
    If ``num_clusters`` is not given, it is estimated, up to ``max_clusters``.
    """
    diagnosed = checkpoint_eagerly(incidents.where(col("cause").isNotNull()))
    embeddings = checkpoint_eagerly(_embed_causes(diagnosed))
    num_distinct = embeddings.select("features").distinct().count()
    if num_clusters is None:
        num_clusters = (
            _estimate_cluster_count(embeddings, max_clusters)
            if num_distinct > 2
            else num_distinct
        )
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters < 2:
        assigned = embeddings.withColumn("prediction", lit(0))
    else:
        models = [
            KMeans(k=num_clusters, seed=seed, weightCol="incidents", initSteps=3).fit(
                embeddings
            )
            for seed in range(_RESTARTS)
        ]
        assigned = min(models, key=lambda model: model.summary.trainingCost).transform(
            embeddings
        )

    most_frequent_cause = F.min(struct(-col("incidents"), "cause"))["cause"]
    size_window = Window.partitionBy(lit(0)).orderBy(desc("size"), "cluster_label")
    clusters = (
        assigned.groupBy("prediction")
        .agg(
            F.sum("incidents").alias("size"), most_frequent_cause.alias("cluster_label")
        )
        .withColumn("cluster_id", row_number().over(size_window))
    )
    cause_lookup = assigned.drop("features").join(
        materialize_lookup_table(clusters), "prediction"
    )
    labeled = with_group_stats(
        diagnosed, cause_lookup, "cause", "incidents", spread_by="write_id"
    )
    return labeled.select(*incidents.columns, "cluster_id", "cluster_label")


def _estimate_cluster_count(embeddings: DataFrame, max_clusters: int) -> int:
    """Estimate the cluster count with PCA: k faults produce k - 1 dominant components.

    With few incidents, noise adds components. This splits a fault across clusters, which is less
    misleading than merging different faults.
    """
    variances = (
        PCA(k=max_clusters - 1, inputCol="features")
        .fit(embeddings)
        .explainedVariance.toArray()
    )
    return int((variances >= _MIN_COMPONENT_STRENGTH * variances[0]).sum()) + 1


def _build_context_features(incidents: DataFrame) -> tuple[DataFrame, list[float]]:
    """Return the hashed context features and the mean feature value of each hash slot.

    There is one row per ``cause`` and ``slot``, with its occurrence count (``seen``) and feature
    value (``amount``). Each context is scaled by the inverse square root of its frequency, then
    hashed into a slot with a random sign. Signed feature hashing approximately preserves norms
    and angles, regardless of how many datasets share the slots.
    """
    dataset_and_day = [col("dataset_id"), to_day(col("incident_at")).cast("string")]
    hashed = [when(value.isNotNull(), xxhash64(value)) for value in dataset_and_day]
    contexts = array(xxhash64("action_taken", "fix_type", "outcome"), *hashed)
    cooccurrences, total_count = checkpoint_with_total(
        incidents.select("cause", posexplode(contexts).alias("kind", "circumstance"))
        .dropna()
        .groupBy("cause", "kind", "circumstance")
        .agg(count("*").alias("seen")),
        F.sum("seen"),
    )
    context_totals = cooccurrences.groupBy("circumstance").agg(
        F.sum("seen").alias("total")
    )
    context_hash = col("circumstance")
    other_dims = _DIMENSIONS - _TREATMENT_DIMENSIONS
    treatment_slot = when(col("kind") == 0, pmod(context_hash, _TREATMENT_DIMENSIONS))
    slot = treatment_slot.otherwise(
        _TREATMENT_DIMENSIONS + pmod(context_hash, other_dims)
    ).cast("int")
    amount = signum(context_hash) * col("seen") * sqrt(total_count / col("total"))
    context_features = checkpoint_eagerly(
        with_group_stats(
            cooccurrences, context_totals, "circumstance", "total", spread_by="cause"
        )
        .groupBy("cause", slot.alias("slot"))
        .agg(F.sum("seen").alias("seen"), F.sum(amount).alias("amount"))
    )
    # Collects at most one row per dimension to the driver.
    amounts = dict(context_features.groupBy("slot").agg(F.sum("amount")).collect())
    return context_features, [
        amounts.get(slot, 0) / (total_count or 1) for slot in range(_DIMENSIONS)
    ]


def _l2_norm(vector: Column) -> Column:
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x * x))


def _scale_vector(vector: Column, factor: Column) -> Column:
    """Multiply ``vector`` by ``factor``.

    ``array_repeat`` evaluates the factor once; inside a lambda it would be evaluated per element.
    """
    return zip_with(vector, array_repeat(factor, _DIMENSIONS), lambda x, y: x * y)


def _embed_causes(incidents: DataFrame) -> DataFrame:
    """Return each distinct ``cause`` with its ``incidents`` count and unit-length ``features``."""
    word = explode_outer(distinct_words(col("cause"))).alias("word")
    cause_words = (
        incidents.groupBy("cause").agg(count("*").alias("incidents")).select("*", word)
    )
    word_profiles = _build_word_profiles(*_build_context_features(incidents)).join(
        cause_words.groupBy("word").agg(count("*").alias("wordings")), "word"
    )
    zero_vector = array_repeat(lit(0.0), _DIMENSIONS)
    # collect_list holds one profile per distinct word in the cause.
    summed = aggregate(
        collect_list("profile"),
        zero_vector,
        lambda a, b: zip_with(a, b, lambda x, y: x + y),
    )
    unit_vector = _scale_vector(
        col("summed"), 1 / greatest(_l2_norm(col("summed")), lit(1e-12))
    )
    return (
        with_group_stats(
            cause_words, word_profiles, "word", "wordings", spread_by="cause"
        )
        .groupBy("cause", "incidents")
        .agg(summed.alias("summed"))
        .select("cause", "incidents", array_to_vector(unit_vector).alias("features"))
    )


def _build_word_profiles(
    context_features: DataFrame, mean_amounts: list[float]
) -> DataFrame:
    """Build each word's ``profile``: its context's chi-square-scaled deviation from the mean."""
    baseline = from_json(lit(str(mean_amounts)), "array<double>")

    def compute_deviation(mean: Column, slot: Column) -> Column:
        residual = zeroifnull(try_element_at("by_slot", slot)) - mean * col("seen")
        return residual / (col("seen") + _HALF_WEIGHT_OCCURRENCES)

    weight = _l2_norm(F.slice("departures", 1, _TREATMENT_DIMENSIONS))
    return (
        context_features.withColumn("word", explode(distinct_words(col("cause"))))
        .groupBy("word", "slot")
        .agg(F.sum("seen").alias("seen"), F.sum("amount").alias("amount"))
        .groupBy("word")
        .agg(
            map_from_entries(collect_list(struct("slot", "amount"))).alias("by_slot"),
            F.sum("seen").alias("seen"),
        )
        .select("word", transform(baseline, compute_deviation).alias("departures"))
        .select("word", _scale_vector(col("departures"), weight).alias("profile"))
    )

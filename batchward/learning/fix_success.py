"""Predict the success probability of automatic repairs from historical attempts."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, concat_ws, lit, transform, when

from batchward.functions.numeric import clamp, is_finite
from batchward.functions.text import distinct_words
from batchward.operators.diagnoses import MIN_AUTO_FIX_CONFIDENCE
from batchward.operators.routing import SUCCESS
from batchward.workspace import checkpoint_eagerly

# L2 regularization strength as a number of attempts, so its effect shrinks as the history grows.
_PRIOR_STRENGTH = 10.0


def predict_success(
    history: DataFrame, attempts: DataFrame, num_features: int = 2**16
) -> DataFrame:
    """Train on ``history`` and add ``success_chance`` to ``attempts``; null if history is empty.

    Success depends on whether the repair suits the cause, so each word of the cause is crossed
    with the repair type. Identical attempts are aggregated into one weighted example before fitting
    the logistic regression. Categorical features are hashed into ``num_features`` buckets, so none
    are dropped.
    """
    inputs = {
        "_traits": _build_categorical_features(),
        "_confidence": _scale_confidence(),
    }
    label = (col("outcome") == SUCCESS).cast("double").alias("label")
    examples = checkpoint_eagerly(
        history.withColumns(inputs)
        .groupBy(*inputs, label)
        .agg(F.count("*").alias("weight"))
    )
    weight = col("weight")
    count, successes = examples.agg(F.sum(weight), F.sum(weight * col("label"))).first()
    if not count or successes in (0, count):
        success_rate = successes / count if count else None
        return attempts.withColumn("success_chance", lit(success_rate).cast("double"))

    stages = [
        HashingTF(inputCol="_traits", outputCol="_flags", numFeatures=num_features),
        VectorAssembler(inputCols=["_flags", "_confidence"], outputCol="features"),
        LogisticRegression(
            weightCol="weight",
            regParam=_PRIOR_STRENGTH / count,
            standardization=False,
            maxIter=30,
            tol=1e-4,
        ),
    ]
    scored = (
        Pipeline(stages=stages).fit(examples).transform(attempts.withColumns(inputs))
    )
    probability = vector_to_array("probability")[1]
    return scored.select(*attempts.columns, probability.alias("success_chance"))


def _build_categorical_features() -> Column:
    repair = concat_ws("=", lit("repair"), "fix_type")
    severity = concat_ws("=", lit("severity"), "severity")
    crosses = transform(
        distinct_words(col("root_cause")), lambda w: concat_ws("&", repair, w)
    )
    return concat(array(repair, severity), crosses)


def _scale_confidence() -> Column:
    """Rescale the confidence score so that the range eligible for auto-fix maps to [-1, 1]."""
    score = col("confidence_score")
    half_range = (1 - MIN_AUTO_FIX_CONFIDENCE) / 2
    scaled = (clamp(score, lit(0.0), lit(1.0)) - 1) / half_range + 1
    return when(is_finite(score), scaled).otherwise(0.0)

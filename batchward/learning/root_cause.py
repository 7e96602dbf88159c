"""A text classifier that assigns the model's replies to the labelled root cause categories.

It uses naive Bayes on each reply's distinct words. The classifier is a table of word counts joined
to the replies, so training needs no iteration and the vocabulary size is not capped.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_position,
    col,
    collect_list,
    count,
    element_at,
    exp,
    explode,
    lit,
    log1p,
    map_from_entries,
    monotonically_increasing_id,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from batchward.functions.text import distinct_words
from batchward.operators.joins import with_group_stats
from batchward.workspace import checkpoint_eagerly


def predict_causes(labelled: DataFrame, replies: DataFrame) -> DataFrame:
    """Train on the full ``diagnosis`` text and ``reviewed_cause``, then classify ``replies``.

    Replaces ``diagnosis`` with ``predicted_cause`` and its confidence ``score``. Both are null if
    there are no labels.
    """
    # Append an empty token to every text, so that its counts equal the label counts.
    words = array_append(distinct_words(col("diagnosis")), "")
    examples = labelled.select("reviewed_cause", explode(words).alias("word")).dropna()
    counts = checkpoint_eagerly(examples.groupBy("word", "reviewed_cause").count())
    label_count = F.sum(when(col("word") == "", col("count")))
    cause_stats = sorted(
        counts.groupBy("reviewed_cause").agg(label_count, F.sum("count")).collect()
    )
    metadata = replies.drop("diagnosis")
    if not cause_stats:
        return metadata.withColumns(
            {
                "predicted_cause": lit(None).cast("string"),
                "score": lit(None).cast("double"),
            }
        )

    tokenized = replies.withColumns(
        {"_reply": monotonically_increasing_id(), "_words": words}
    )
    tokenized = checkpoint_eagerly(tokenized.drop("diagnosis"))
    reply_words = tokenized.select("_reply", explode("_words").alias("word"))
    counts_by_cause = map_from_entries(collect_list(struct("reviewed_cause", "count")))
    model = counts.groupBy("word").agg(counts_by_cause.alias("seen"))
    vocab_size = model.count()
    word_stats = reply_words.groupBy("word").count().join(model, "word", "left")

    def log_likelihood(cause: str, text_count: int, word_count: int) -> Column:
        # Decimal sums are order-independent, so identical texts get exactly equal scores.
        term = log1p(zeroifnull(try_element_at("seen", lit(cause)))).cast(
            "decimal(8,6)"
        )
        log_normalizer = count("seen") * math.log(word_count + vocab_size)
        return math.log(text_count) + F.sum(term).cast("double") - log_normalizer

    class_scores = (
        with_group_stats(reply_words, word_stats, "word", "count", spread_by="_reply")
        .groupBy("_reply")
        .agg(
            array(*(log_likelihood(*stats) for stats in cause_stats)).alias("_evidence")
        )
    )
    argmax = array_position("_evidence", array_max("_evidence")).cast("int")
    return tokenized.join(class_scores, "_reply").select(
        *metadata.columns,
        element_at(lit([cause for cause, _, _ in cause_stats]), argmax).alias(
            "predicted_cause"
        ),
        _compute_confidence(col("_evidence"), size("_words")).alias("score"),
    )


def _compute_confidence(log_likelihoods: Column, word_count: Column) -> Column:
    """Return the top class probability, temperature-scaled because words are not independent."""
    max_score = array_max(log_likelihoods)
    temperature = log1p(word_count)
    return 1 / aggregate(
        log_likelihoods,
        lit(0.0),
        lambda acc, x: acc + exp((x - max_score) / temperature),
    )

"""Quality filtering with weak supervision, using a label model to weight heuristic rule votes.

Each rule labels a document good or bad, or abstains. No ground truth is needed:
expectation-maximisation estimates each rule's accuracy on good and bad documents from the
agreement between rules (Dawid and Skene, 1979; Ratner et al., "Data Programming", 2016). A
document's score is its posterior probability of being good, so a single negative vote from an
unreliable rule does not reject it.

Spark counts each vote combination across the corpus. These counts are sufficient to fit the model,
and there are at most ``3 ** len(rules)`` combinations.

Null, empty and blank texts get quality 0, and all rules abstain on them. Long texts are never
truncated. Each input row is counted once and produces one output row, even if its id is null or
duplicated. The threshold is inclusive. Only ``doc_id`` and ``text`` are read. Empty input produces
empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, expr, lit, when

from batchward.llm.text_statistics import compute_text_statistics
from batchward.workspace import stored

GOOD, ABSTAIN, BAD = 1, 0, -1

# Caps the vote combinations collected to the driver at 3 ** 12, about half a million.
_MAX_RULES = 12
# Priors: fraction of good documents, accuracy on good documents, accuracy on bad documents.
_PRIOR = 0.8, 0.95, 0.6
_PRIOR_DOCUMENTS = 5.0
_CONVERGENCE_TOLERANCE = 1e-9
_MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class VotingRule:
    """A labelling function that thresholds ``measure``, a SQL expression over text statistics.

    Votes good at or beyond the ``good`` threshold and bad at or beyond the ``bad`` threshold.
    Abstains between the thresholds and on texts with fewer than ``min_words`` words.
    """

    name: str
    measure: str
    good: float
    bad: float
    min_words: int = 1

    def vote(self) -> Column:
        """Return a column that evaluates to ``GOOD``, ``BAD`` or ``ABSTAIN``."""
        severity = (expr(self.measure) - self.good) / (self.bad - self.good)
        abstain_if_short = when(col("n_words") < max(self.min_words, 1), ABSTAIN)
        return (
            abstain_if_short.when(severity <= 0, GOOD)
            .when(severity >= 1, BAD)
            .otherwise(ABSTAIN)
        )


RULES = (
    VotingRule("symbols", "n_symbols / n_words", good=0.05, bad=0.1),
    VotingRule("noise", "n_noisy_words / n_words", good=0.03, bad=0.1),
    VotingRule("capitals", "n_upper_words / n_words", good=0.15, bad=0.3, min_words=10),
    VotingRule("letters", "n_lettered_words / n_words", good=0.9, bad=0.8),
    VotingRule(
        "word_length", "abs(word_chars / n_words - 6)", good=2.5, bad=3.5, min_words=10
    ),
    VotingRule(
        "stop_words", "n_stop_words / n_words", good=0.18, bad=0.12, min_words=30
    ),
    VotingRule("top_word", "n_top_word / n_words", good=0.15, bad=0.2, min_words=30),
    VotingRule(
        "variety", "ln(n_distinct_words) / ln(n_words)", good=0.8, bad=0.7, min_words=30
    ),
    VotingRule(
        "repeated_phrases", "n_repeat_words / n_words", good=0.25, bad=0.4, min_words=10
    ),
    VotingRule("repeated_lines", "n_dup_lines / n_lines", good=0.15, bad=0.3),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model with the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation, weighting the rows of ``votes`` by ``counts``."""

        def estimate_rate(
            successes: np.ndarray, trials: np.ndarray, prior: float
        ) -> np.ndarray:
            return (successes + prior * _PRIOR_DOCUMENTS) / (trials + _PRIOR_DOCUMENTS)

        class_prior, good_accuracy_prior, bad_accuracy_prior = _PRIOR
        model = cls(
            class_prior,
            np.full(votes.shape[1], good_accuracy_prior),
            np.full(votes.shape[1], bad_accuracy_prior),
        )
        posterior = model.posterior(votes)
        has_vote = votes != ABSTAIN
        for _ in range(_MAX_ITERATIONS):
            good_counts = counts * posterior
            bad_counts = counts * (1 - posterior)
            accuracy_on_good = estimate_rate(
                good_counts @ (votes == GOOD),
                good_counts @ has_vote,
                good_accuracy_prior,
            )
            accuracy_on_bad = estimate_rate(
                bad_counts @ (votes == BAD), bad_counts @ has_vote, bad_accuracy_prior
            )
            # Clamp at chance level: a rule may be uninformative, but its votes are never inverted.
            accuracy_on_bad = np.maximum(accuracy_on_bad, 1 - accuracy_on_good)
            model = cls(
                float(estimate_rate(good_counts.sum(), counts.sum(), class_prior)),
                accuracy_on_good,
                accuracy_on_bad,
            )
            posterior, prev_posterior = model.posterior(votes), posterior
            if (
                np.abs(posterior - prev_posterior).max(initial=0)
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of ``votes``."""
        prior, good_weights, bad_weights = self._log_odds()
        return 1 / (
            1
            + np.exp(
                -(prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights)
            )
        )

    def posterior_column(self, votes: Column) -> Column:
        """Return ``posterior`` as a Spark expression over the ``votes`` array column."""
        prior, good_weights, bad_weights = self._log_odds()
        log_likelihood_ratios = [
            when(votes[i] == GOOD, good_weight)
            .when(votes[i] == BAD, bad_weight)
            .otherwise(0.0)
            for i, (good_weight, bad_weight) in enumerate(
                zip(good_weights.tolist(), bad_weights.tolist(), strict=True)
            )
        ]
        return 1 / (1 + exp(-sum(log_likelihood_ratios, lit(prior))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )


def score_quality(
    docs: DataFrame, rules: Sequence[VotingRule] = RULES, threshold: float = 0.5
) -> tuple[DataFrame, LabelModel]:
    """Score each document and return the scores together with the fitted label model.

    Each output row has the text statistics plus ``votes``, ``quality`` and ``passed``.
    """
    if not 0 < len(rules) <= _MAX_RULES:
        raise ValueError(f"there must be from 1 to {_MAX_RULES} rules")
    votes = array(*(rule.vote().cast("tinyint") for rule in rules))
    votes_df = stored(compute_text_statistics(docs).withColumn("votes", votes), "votes")
    has_words = col("n_words") > 0
    vote_counts = votes_df.where(has_words).groupBy("votes").count().toArrow()
    combinations = (
        vote_counts["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(rules))
    )
    model = LabelModel.fit(combinations, vote_counts["count"].to_numpy())
    quality = when(
        has_words, F.round(model.posterior_column(col("votes")), 6)
    ).otherwise(0.0)
    scored_docs = votes_df.withColumn("quality", quality)
    return scored_docs.withColumn("passed", col("quality") >= threshold), model

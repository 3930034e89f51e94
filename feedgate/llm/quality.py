"""Quality filtering with weak supervision, using only DataFrame functions.

Each rule votes for a document, votes against it, or abstains. Expectation-maximisation (Dawid and Skene,
1979) estimates each rule's accuracy on good and bad documents from the votes alone. Documents are then
scored by posterior probability, so a single unreliable rule cannot reject one.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.text import WORD, join_as_struct, document_key, let, words
from feedgate.storage import collect_at_most, materialize

FOR, ABSTAIN, AGAINST = 1, 0, -1
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_VOTE_PATTERNS = 3**10

# Smoothing prior: each rule starts with this many pseudo-observations at these accuracies.
PRIOR_DOCUMENTS = 4
PRIOR_ACCURACY_ON_GOOD = 0.95
PRIOR_ACCURACY_ON_BAD = 0.5

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it "
    "der die das und den von zu mit ist im "
    "le la les de des et un une du est "
    "el los las que y en por del se"
).split()


@dataclass(frozen=True)
class QualityRule:
    """Two SQL predicates over the columns of ``compute_text_metrics``. The rule abstains if neither is true."""

    name: str
    against: str
    in_favour: str

    def vote(self) -> Column:
        return (
            F.when(F.expr(self.against), AGAINST)
            .when(F.expr(self.in_favour), FOR)
            .otherwise(ABSTAIN)
        )


RULES = (
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    QualityRule(
        "punctuation", "n_marks > 0.2 * word_chars", "n_marks < 0.08 * word_chars"
    ),
    QualityRule(
        "plain_words", "n_odd_words > 0.2 * n_words", "n_odd_words < 0.05 * n_words"
    ),
    QualityRule(
        "capitals", "n_capitals > 0.4 * word_chars", "n_capitals < 0.15 * word_chars"
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines >= 3 AND n_dup_lines = 0",
    ),
    QualityRule(
        "repeated_words",
        "n_repeat_words > 0.2 * n_words",
        "n_words >= 20 AND n_repeat_words < 0.05 * n_words",
    ),
    QualityRule("stutter", "n_stutters > 0.3 * n_words", "n_stutters < 0.05 * n_words"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 2.5 * n_words AND 12 * n_words",
        "word_chars < 9 * n_words",
    ),
    QualityRule(
        "stop_words", "n_words >= 50 AND n_stop_words < 2", "n_stop_words >= 4"
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the class prior for good documents and each rule's accuracy on good and bad ones."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        pattern_counts: Sequence[tuple[Sequence[int], int]],
        n_rules: int,
        max_iter: int = 100,
    ) -> LabelModel:
        """Fit the model with EM, given each distinct vote pattern and its document count."""
        posteriors = [
            1 / (1 + 3.0 ** (2 * list(votes).count(AGAINST) - 3))
            for votes, _ in pattern_counts
        ]
        for _ in range(max_iter):
            model = cls._maximise(pattern_counts, posteriors, n_rules)
            prev_posteriors, posteriors = posteriors, model.posteriors(
                [votes for votes, _ in pattern_counts]
            )
            if all(
                abs(old - new) < 1e-6
                for old, new in zip(prev_posteriors, posteriors, strict=True)
            ):
                break
        return model

    @classmethod
    def _maximise(
        cls, pattern_counts, posteriors: list[float], n_rules: int
    ) -> LabelModel:
        good_weights = [
            count * p_good
            for (_, count), p_good in zip(pattern_counts, posteriors, strict=True)
        ]
        bad_weights = [
            count * (1 - p_good)
            for (_, count), p_good in zip(pattern_counts, posteriors, strict=True)
        ]

        def estimate_accuracy(
            rule: int, weights: list[float], correct_vote: int, prior: float
        ) -> float:
            weighted_votes = [
                (votes[rule], w)
                for (votes, _), w in zip(pattern_counts, weights, strict=True)
                if votes[rule]
            ]
            correct_weight = sum(
                w for vote, w in weighted_votes if vote == correct_vote
            )
            return (correct_weight + prior * PRIOR_DOCUMENTS) / (
                sum(w for _, w in weighted_votes) + PRIOR_DOCUMENTS
            )

        return cls(
            (sum(good_weights) + 1) / (sum(good_weights) + sum(bad_weights) + 2),
            tuple(
                estimate_accuracy(rule, good_weights, FOR, PRIOR_ACCURACY_ON_GOOD)
                for rule in range(n_rules)
            ),
            tuple(
                estimate_accuracy(rule, bad_weights, AGAINST, PRIOR_ACCURACY_ON_BAD)
                for rule in range(n_rules)
            ),
        )

    def evidence(self) -> list[dict[int, float]]:
        """Return each rule's log-likelihood ratio per vote. A rule no better than chance contributes zero."""
        return [
            {
                FOR: max(0.0, math.log(tpr / (1 - tnr))),
                ABSTAIN: 0.0,
                AGAINST: min(0.0, math.log((1 - tpr) / tnr)),
            }
            for tpr, tnr in zip(
                self.accuracy_on_good, self.accuracy_on_bad, strict=True
            )
        ]

    def prior_log_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def posteriors(self, patterns: Sequence[Sequence[int]]) -> list[float]:
        prior = self.prior_log_odds()
        evidence = self.evidence()
        log_odds = (
            prior + sum(llr[vote] for llr, vote in zip(evidence, votes, strict=True))
            for votes in patterns
        )
        return [(1 + math.tanh(logit / 2)) / 2 for logit in log_odds]

    def posterior(self, votes: Column) -> Column:
        log_odds = F.lit(self.prior_log_odds())
        for rule, llr in enumerate(self.evidence()):
            log_odds += (
                F.when(votes[rule] == FOR, llr[FOR])
                .when(votes[rule] == AGAINST, llr[AGAINST])
                .otherwise(0.0)
            )
        return (1 + F.tanh(log_odds / 2)) / 2


def score_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_metrics`` counts, ``votes``, ``quality`` and filter flags per input row.

    ``base_failed`` flags text that is too short or too repetitive to assess, including null and empty
    text. Other rows are ``kept`` if ``quality`` is at least ``min_probability``. Duplicate rows are each
    counted and get the same result. Other columns are ignored. The model is fitted on all rows, but
    only the distinct vote patterns (at most ``3 ** len(rules)``) are collected to the driver.
    """
    return _with_quality_scores(docs, rules, min_probability).drop("key")


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as ``kept``, with their columns unchanged."""
    rejected = (
        _with_quality_scores(docs, rules, min_probability)
        .filter(~F.col("kept"))
        .select("key", "kept")
    )
    return join_as_struct(docs, document_key(), rejected, "left_anti")[0]


def fit_label_model(doc_votes: DataFrame, n_rules: int) -> LabelModel:
    pattern_counts = collect_at_most(
        doc_votes.groupBy("votes").count(), MAX_VOTE_PATTERNS, "patterns of votes"
    )
    return LabelModel.fit(sorted(map(tuple, pattern_counts)), n_rules)


def _with_quality_scores(
    docs: DataFrame, rules: Sequence[QualityRule], min_probability: float
) -> DataFrame:
    metrics = materialize(compute_text_metrics(docs), "quality-counts")
    doc_votes = metrics.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    quality = fit_label_model(doc_votes, len(rules)).posterior(F.col("votes"))
    scored = doc_votes.withColumns({"quality": quality, "base_failed": base_failed})
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_probability)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules over each document's full text."""
    text = F.col("text")
    tokens = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        document_key().alias("key"),
        "doc_id",
        F.coalesce(text, F.lit("")).alias("text"),
        words(text).alias("words"),
        F.filter(
            F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD)
        ).alias("lines"),
    )

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    metrics = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(tokens),
        "n_marks": count_matches(r"[\p{P}\p{S}]"),
        "n_capitals": count_matches(r"\p{Lu}"),
        # Words that end in a symbol or in a run of exclamation or question marks.
        "n_odd_words": count_matches(
            r"[#*$%&|<>=~^_!?](?<![^!?][!?])(?![^\x20\x09-\x0D])"
        ),
        "n_stutters": F.size(
            F.filter(tokens, lambda token, i: token == F.get(tokens, i - 1))
        ),
        "n_stop_words": F.size(F.array_intersect(tokens, F.lit(STOP_WORDS))),
    }
    return tokenized.select(
        "key",
        "doc_id",
        *(metric.cast("long").alias(name) for name, metric in metrics.items()),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting the n-grams makes this O(n log n)."""
    starts = F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW)
    ngram_hashes = F.transform(
        starts,
        lambda i: F.xxhash64(*(tokens[i + offset] for offset in range(REPEAT_WINDOW))),
    )

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["hash"] == F.get(ngrams, i - 1)["hash"]) | (
                ngram["hash"] == F.get(ngrams, i + 1)["hash"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_newly_covered(positions: Column) -> Column:
        return F.transform(
            positions,
            lambda start, i: F.least(
                start - F.get(positions, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )

    def count_covered_words(hashes: Column) -> Column:
        ngrams = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
            )
        )
        total = F.aggregate(
            let(let(ngrams, find_duplicate_starts), count_newly_covered),
            F.lit(0),
            lambda acc, x: acc + x,
        )
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), total
        ).otherwise(0)

    return F.when(
        F.size(tokens) > REPEAT_WINDOW, let(ngram_hashes, count_covered_words)
    ).otherwise(0)

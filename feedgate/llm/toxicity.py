"""Toxicity scoring with a weighted lexicon, matched against normalized text by an Aho-Corasick automaton.

The weights of the matched terms are summed, excluding matches inside an exception phrase, and divided by
the text length. A logistic function maps that density to a score. The lexicon is seeded with a short English
list. Training on labelled documents adds words, stems and exceptions in any language, and fits all weights.

A term is a word or phrase. A leading or trailing ``*`` is a wildcard for the rest of the word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.folding import normalize_words
from feedgate.llm.sampling import bounded_sample
from feedgate.llm.text import with_fields
from feedgate.storage import materialize

# Common English insults and threats, and harmless phrases that contain one.
INSULTS = (
    "asshole*, bastard*, bitch*, cretin*, degenerate, dickhead*, dimwit*, disgusting, dumb, dumbass*, fuck*, "
    "go die, hate you, idiot*, imbecile*, jackass*, jerk, kill yourself, loser, losers, moron*, pathetic, "
    "piece of shit, scum, scumbag*, shut up, slut*, stupid, trash, vermin, whore*, worthless"
).split(", ")
HARMLESS_PHRASES = (
    "bastard file, degenerate case, degenerate matter, dumb luck, dumb terminal, idiot proof, jerk chicken, "
    "knee jerk, pathetic fallacy, pond scum, soap scum, the trash, trash bag, trash bin, trash can, vermin control"
).split(", ")

# Added to every word count as smoothing, so that a chance match in a short text does not dominate its score.
PRIOR_WORDS = 100
# With the untrained defaults, one matched term in a hundred-word text scores 0.5.
DEFAULT_BIAS, DEFAULT_WEIGHT = -4.0, 8.0

SHORTEST_STEM = 3
LONGEST_STEM = 10
LONGEST_WORD = 40
# Minimum odds ratio (against the baseline toxic odds) and log-likelihood ratio for a learned term.
MIN_ODDS_RATIO, MIN_EVIDENCE = 8.0, 10.0
MIN_EXCEPTION_EVIDENCE = 4.0
MAX_PENDING_COUNTS = 500_000
FIT_STEPS = 600
LEARNING_RATE = 0.2
PRIOR_STRENGTH = 0.01

SCORE_TYPE = pa.struct(
    {"score": pa.float64(), "predicted": pa.int32(), "n_terms": pa.int64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exceptions, stored as normalized patterns in which a space marks a word boundary."""

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: frozenset[str] = frozenset()
    bias: float = DEFAULT_BIAS

    @classmethod
    def of(cls, terms: Mapping[str, float], exceptions: Iterable[str] = ()) -> Lexicon:
        return cls(
            {_term_to_pattern(term): weight for term, weight in terms.items()},
            frozenset(map(_term_to_pattern, exceptions)),
        )

    def hits(self, line: str) -> list[tuple[int, str]]:
        """Return (offset, pattern) for each match in a normalized line, unless inside an exception or longer term."""
        if not self.weights:
            return []
        matches = sorted(
            (end - len(pattern) + 1, -end, pattern)
            for end, pattern in self._automaton.iter(line)
        )
        term_matches, max_end = [], -1
        for start, negated_end, pattern in matches:
            if -negated_end > max_end and pattern not in self.exceptions:
                term_matches.append((start, pattern))
            max_end = max(max_end, -negated_end)
        return term_matches

    def densities(self, line: str) -> dict[str, float]:
        """Return the smoothed frequency of each matched term in a normalized line, per hundred words."""
        length = line.count(" ") - 1 + PRIOR_WORDS
        return {
            term: 100 * count / length
            for term, count in Counter(term for _, term in self.hits(line)).items()
        }

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_automaton"
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for pattern in (*self.weights, *self.exceptions):
            automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        return automaton


def english_lexicon() -> Lexicon:
    return Lexicon.of(dict.fromkeys(INSULTS, DEFAULT_WEIGHT), HARMLESS_PHRASES)


def normalize_line(text: str | None) -> str:
    """Join the normalized words of a text, with a space before and after each."""
    return " ".join(["", *normalize_words(text or ""), ""])


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``, else 0) and ``n_terms`` (distinct matches).

    Only ``text`` is scored, and it is never truncated. Null or empty text scores the same as text with no matches.
    All rows are preserved, including duplicates, and empty input gives empty output. Existing columns with
    these names are overwritten. No shuffle is required.
    """

    def score_text(text: str | None) -> tuple[float, int, int]:
        densities = lexicon.densities(normalize_line(text))
        score = float(
            _logistic(
                lexicon.bias
                + sum(
                    lexicon.weights[term] * density
                    for term, density in densities.items()
                )
            )
        )
        return score, int(score >= threshold), len(densities)

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array([score_text(text.as_py()) for text in texts], SCORE_TYPE)

    return with_fields(
        docs,
        F.arrow_udf(score_batch, "score double, predicted int, n_terms long")("text"),
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon | None = None,
    max_examples: int = 20_000,
    max_terms: int = 2000,
) -> Lexicon:
    """Extend and refit ``base_lexicon`` (English by default) using ``labels`` with ``doc_id`` and ``toxic`` (0 or 1).

    At most ``max_examples`` labelled ids are sampled by hash, with up to half of that limit toxic. Word counts run
    in Spark. The driver collects at most ``max_terms`` new terms, as many exceptions, and the term densities of each
    example. Duplicate texts count once, and as toxic if any of their labels is. Null labels, null ids and texts without
    words are ignored. ``base_lexicon`` is returned unchanged unless examples of both classes remain.
    """
    base_lexicon = english_lexicon() if base_lexicon is None else base_lexicon
    examples, sampling_odds_ratio = _sample_examples(docs, labels, max_examples)
    word_counts = dict(
        examples.groupBy("toxic")
        .agg(F.sum(F.size(F.array_distinct(F.split("line", " "))) - 1))
        .collect()
    )
    if len(word_counts) < 2:
        return base_lexicon

    terms = _select_discriminative_terms(
        examples, word_counts[1] / word_counts[0], max_terms
    )
    unfitted = Lexicon(
        dict.fromkeys(terms, 0.0) | dict(base_lexicon.weights), base_lexicon.exceptions
    )
    exceptions = base_lexicon.exceptions | _find_harmless_phrases(
        examples, unfitted, word_counts[1] / word_counts[0], max_terms
    )
    return _fit_weights(
        examples, Lexicon(unfitted.weights, exceptions), sampling_odds_ratio
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, float]:
    """Return distinct normalized lines with their labels, and the factor by which sampling scaled the toxic odds."""
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("toxic").count().collect())
    sample_sizes = {1: min(counts[1], limit // 2)}
    sample_sizes[0] = min(counts[0], limit - sample_sizes[1])
    clean, toxic = (
        bounded_sample(
            valid_labels.filter(f"toxic = {y}"), counts[y], sample_sizes[y], "doc_id"
        )
        for y in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )

    def normalize_batch(texts: pa.Array) -> pa.Array:
        return pa.array([normalize_line(text.as_py()) for text in texts], pa.string())

    lines = texts.select(
        F.arrow_udf(normalize_batch, "string")("text").alias("line"), "toxic"
    )
    examples = materialize(
        lines.groupBy("line").agg(F.max("toxic").alias("toxic")), "toxicity-examples"
    )
    sampling_rates = [(sample_sizes[y] + 1) / (counts[y] + 1) for y in (0, 1)]
    return examples.filter(F.col("line") != " "), sampling_rates[1] / sampling_rates[0]


def _select_discriminative_terms(
    examples: DataFrame, baseline_odds: float, limit: int
) -> list[str]:
    """Select words and stems overrepresented in toxic texts. If one is a prefix of another, keep the higher ranked."""

    def extract_candidates(line: str) -> list[str]:
        words = [f" {word}" for word in set(line.split()) if len(word) <= LONGEST_WORD]
        stems = [
            word[:end]
            for word in words
            for end in range(SHORTEST_STEM + 1, min(len(word), LONGEST_STEM + 2))
        ]
        return stems + [f"{word} " for word in words]

    counts = _count_patterns(examples, extract_candidates).filter(
        F.col("toxic") >= MIN_ODDS_RATIO * baseline_odds * F.col("clean")
    )
    counts = counts.withColumn(
        "evidence", _log_likelihood_ratio(F.lit(baseline_odds))
    ).filter(F.col("evidence") >= MIN_EVIDENCE)
    terms: list[str] = []
    for row in (
        counts.orderBy(F.desc("evidence"), F.desc(F.length("pattern")), "pattern")
        .limit(limit)
        .collect()
    ):
        if not any(
            row.pattern.startswith(term) or term.startswith(row.pattern)
            for term in terms
        ):
            terms.append(row.pattern)
    return terms


def _find_harmless_phrases(
    examples: DataFrame, lexicon: Lexicon, baseline_odds: float, limit: int
) -> frozenset[str]:
    """Find matched words, alone or with an adjacent word, whose toxic odds are well below the threshold for a term."""

    def extract_contexts(line: str) -> set[str]:
        phrases = set()
        for start, term in lexicon.hits(line):
            left = line.rindex(" ", 0, start + 1)
            right = line.index(" ", start + len(term) - 1)
            prev_start = max(line.rfind(" ", 0, left), 0)
            next_end = max(line.find(" ", right + 1), right)
            phrases.update(
                [
                    line[left : right + 1],
                    line[prev_start : right + 1],
                    line[left : next_end + 1],
                ]
            )
        return {phrase for phrase in phrases if len(phrase) <= 3 * LONGEST_WORD}

    min_odds = MIN_ODDS_RATIO * baseline_odds
    counts = _count_patterns(examples, extract_contexts).filter(
        F.col("toxic") < math.sqrt(min_odds * baseline_odds) * F.col("clean")
    )
    counts = counts.withColumn(
        "evidence", _log_likelihood_ratio(F.lit(min_odds))
    ).filter(F.col("evidence") >= MIN_EXCEPTION_EVIDENCE)
    return frozenset(
        row.pattern
        for row in counts.orderBy(F.desc("evidence"), "pattern").limit(limit).collect()
    )


def _count_patterns(
    examples: DataFrame, extract_patterns: Callable[[str], Iterable[str]]
) -> DataFrame:
    """Count the occurrences of each ``pattern`` in ``clean`` and in ``toxic`` examples."""

    def count_partition(batches) -> Iterator[pa.RecordBatch]:
        def flush(label: int) -> pa.RecordBatch:
            counter, pending[label] = pending[label], Counter()
            columns = [
                pa.array(counter, pa.string()),
                np.full(len(counter), label),
                np.fromiter(counter.values(), int),
            ]
            return pa.record_batch(columns, ["pattern", "label", "count"])

        pending = [Counter(), Counter()]
        for batch in batches:
            for line, label in zip(
                batch["line"], batch["toxic"].to_pylist(), strict=True
            ):
                pending[label].update(extract_patterns(line.as_py()))
                if len(pending[label]) > MAX_PENDING_COUNTS:
                    yield flush(label)
        yield from map(flush, (0, 1))

    by_pattern = examples.mapInArrow(
        count_partition, "pattern string, label long, count long"
    ).groupBy("pattern")
    toxic_count = F.col("label") * F.col("count")
    return by_pattern.agg(
        F.sum(F.col("count") - toxic_count).alias("clean"),
        F.sum(toxic_count).alias("toxic"),
    )


def _log_likelihood_ratio(odds: Column) -> Column:
    """Compute the log-likelihood ratio of the ``toxic`` and ``clean`` counts against the expected ``odds``."""
    toxic, clean = F.col("toxic"), F.col("clean")
    count_pairs = [
        (toxic, (toxic + clean) * odds / (1 + odds)),
        (clean, (toxic + clean) / (1 + odds)),
    ]
    return sum(
        F.when(count > 0, count * F.log(count / expected)).otherwise(0)
        for count, expected in count_pairs
    )


def _fit_weights(
    examples: DataFrame, lexicon: Lexicon, sampling_odds_ratio: float
) -> Lexicon:
    """Fit a logistic regression with Adam. Weights are non-negative and regularized towards their initial values."""
    vocabulary = {term: index for index, term in enumerate(sorted(lexicon.weights))}
    feature_type = pa.list_(pa.struct({"term": pa.int64(), "density": pa.float64()}))

    def extract_features(lines: pa.Array) -> pa.Array:
        per_line = (lexicon.densities(line.as_py()).items() for line in lines)
        return pa.array(
            [
                [(vocabulary[term], density) for term, density in densities]
                for densities in per_line
            ],
            feature_type,
        )

    features_col = F.arrow_udf(
        extract_features, "array<struct<term:long,density:double>>"
    )("line")
    table = examples.select(
        F.xxhash64("line").alias("order"), "toxic", features_col.alias("found")
    ).toArrow()
    table = table.sort_by("order")
    features = table["found"].combine_chunks()
    labels = table["toxic"].to_numpy()
    row_idx, (term_idx, density) = features.value_parent_indices().to_numpy(), map(
        np.array, features.flatten().flatten()
    )

    prior = np.array([*(lexicon.weights[term] for term in vocabulary), lexicon.bias])
    params = prior.copy()
    first_moment = np.zeros_like(prior)
    second_moment = np.zeros_like(prior)
    for step in range(1, FIT_STEPS + 1):
        errors = (
            _logistic(
                params[-1]
                + np.bincount(row_idx, params[term_idx] * density, len(labels))
            )
            - labels
        )
        gradient = np.append(
            np.bincount(term_idx, errors[row_idx] * density, len(vocabulary)),
            errors.sum(),
        )
        gradient += PRIOR_STRENGTH * (params - prior)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.02 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.98**step)) + 1e-8)
        )
        params -= LEARNING_RATE * (1 - step / FIT_STEPS) * direction
        params[:-1] = params[:-1].clip(0)
    weights = dict(zip(vocabulary, params[:-1].tolist(), strict=True))
    return Lexicon(
        weights, lexicon.exceptions, float(params[-1]) - math.log(sampling_odds_ratio)
    )


def _logistic(logit):
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _term_to_pattern(term: str) -> str:
    if not (words := normalize_words(term)):
        raise ValueError(f"The term {term!r} has no word")
    return (
        " " * (not term.startswith("*"))
        + " ".join(words)
        + " " * (not term.endswith("*"))
    )

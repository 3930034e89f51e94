"""Language identification using error-correcting output codes.

Each language has a binary codeword, and one logistic classifier on hashed byte n-grams predicts each
bit (Dietterich and Bakiri, 1995). A text is assigned the language with the nearest codeword, where each
bit's loss is weighted by its classifier's accuracy on that language (Escalera et al., 2010).
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.functions.columns import constant
from feedgate.llm.sampling import uniform
from feedgate.llm.text import with_fields
from feedgate.storage import collect_at_most, materialize

UNDETERMINED = "und"
FEATURE_BITS = 12
MAX_NGRAM_LENGTH = 4
BYTES_PER_STEP = 1 << 20
TEXTS_PER_BATCH = 512
MAX_LANGUAGES = 1000
MAX_EXHAUSTIVE_LANGUAGES = 7
EPOCHS = 10
BATCH_EXAMPLES = 64
MIN_STEPS = 400
LEARNING_RATE = 0.05
WEIGHT_DECAY = 1e-5

# Used as the runner-up distance when the model has only one language.
SENTINEL_DISTANCE = 1e9

HAS_LETTER = r"\p{L}"


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``code`` and ``reliability`` have shape (languages, bits), and ``weights`` has shape (features, bits).
    ``usual_gaps`` holds each language's typical distance gap between the nearest and second-nearest codewords.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray
    usual_gaps: np.ndarray | None = None

    def decode(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's nearest language index, its softmax probability, and its lead over the runner-up.

        The lead is the gap between their distances, divided by the language's ``usual_gaps`` entry if available.
        """
        logits = features @ self.weights
        distances = sum(
            np.logaddexp(0, -bit * logits) @ (self.reliability * (self.code == bit)).T
            for bit in (-1, 1)
        )
        probs = np.exp(distances.min(1, keepdims=True) - distances)
        probs /= probs.sum(1, keepdims=True)
        nearest = distances.argmin(1)
        sorted_distances = np.sort(
            np.pad(distances, ((0, 0), (0, 1)), constant_values=SENTINEL_DISTANCE),
            axis=1,
        )
        gaps = sorted_distances[:, 1] - sorted_distances[:, 0]
        return (
            nearest,
            probs.max(1),
            gaps if self.usual_gaps is None else gaps / self.usual_gaps[nearest],
        )


def fit_language_model(
    labelled: DataFrame, max_examples: int = 6000, seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``. Rows with a null language or no letters are ignored.

    The classifiers are fitted on the driver, using feature vectors (8 kB each) of at most ``max_examples``
    full texts. Texts are sampled by hash and stratified so that every language gets a roughly equal share
    and at least one text, even if that exceeds the limit. Duplicate texts count once.
    """
    valid_docs = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER)
    ).select("lang", "text")
    valid_docs = valid_docs.withColumn("draw", uniform(F.lit(seed), "text"))
    distinct_keys = materialize(
        valid_docs.select("lang", "draw").distinct(), "labelled-texts"
    )
    lang_stats = collect_at_most(
        distinct_keys.groupBy("lang").agg(F.count("*"), F.min("draw")),
        MAX_LANGUAGES,
        "languages",
    )
    if not lang_stats:
        return LanguageModel((), np.zeros((0, 0)), np.zeros((0, 0)), np.zeros((0, 0)))

    # Approximate each text's rank within its language, then sample the lowest ranks of every language first.
    stats_col = constant(
        {lang: values for lang, *values in lang_stats}, "map<string,array<double>>"
    )[F.col("lang")]
    ranked = distinct_keys.withColumn(
        "rank", (F.col("draw") - stats_col[1]) * stats_col[0]
    )
    cap = _per_language_cap([row[1] for row in lang_stats], max_examples)
    sampled_keys = (
        ranked.filter(F.col("rank") <= cap)
        .orderBy("rank", "lang")
        .limit(max(max_examples, len(lang_stats)))
    )
    features_udf = F.arrow_udf(
        lambda texts: pa.array(
            [ngram_features(text.as_py()).astype("<f2").tobytes() for text in texts],
            pa.binary(),
        ),
        "binary",
    )
    sample = valid_docs.join(F.broadcast(sampled_keys), ["lang", "draw"]).distinct()
    rows = sorted(sample.select("rank", "lang", features_udf("text")).collect())

    languages = tuple(sorted({row[1] for row in rows}))
    features = (
        np.frombuffer(b"".join(row[2] for row in rows), "<f2")
        .reshape(len(rows), -1)
        .astype(np.float32)
    )
    labels = np.array([languages.index(row[1]) for row in rows])
    rng = np.random.default_rng(seed)
    code = generate_codewords(len(languages), rng)
    weights = _fit_bit_classifiers(features, code[labels], rng)
    correct = (features @ weights) * code[labels] > 0
    accuracy = np.stack(
        [
            (correct[labels == i].sum(0) + 1) / ((labels == i).sum() + 2)
            for i in range(len(languages))
        ]
    )
    reliability = accuracy * code.shape[1] / accuracy.sum(1, keepdims=True).clip(1e-9)
    gaps = LanguageModel(languages, code, weights, reliability).decode(features)[2]
    median_gaps = np.array(
        [max(np.median(gaps[labels == i]), 1) for i in range(len(languages))]
    )
    return LanguageModel(languages, code, weights, reliability, median_gaps)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, and an ``ambiguous`` flag for leads below ``min_lead``.

    Predictions use the full ``text`` and no other column. If the text is null or has no letters, or the model
    has no languages, the result is ``und`` with score 0 and ``ambiguous`` false. Ties are broken by language name.
    All rows are preserved, including duplicates, and existing columns with these names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(astuple(model))
    predict_udf = F.arrow_udf(
        lambda texts: _predict(LanguageModel(*broadcast_model.value), texts, min_lead),
        "lang_pred string, score double, ambiguous boolean",
    )
    return with_fields(
        docs, predict_udf(F.when(F.col("text").rlike(HAS_LETTER), F.col("text")))
    )


def generate_codewords(n_languages: int, rng: np.random.Generator) -> np.ndarray:
    """Return a code matrix with one row of +1/-1 bits per language.

    Uses an exhaustive code for small language sets, otherwise the best separated of 200 random codes.
    """
    if n_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 1 << (n_languages - 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1
    shape = (n_languages, math.ceil(10 * math.log2(n_languages)))
    candidates = (rng.choice([-1.0, 1.0], shape) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(n_languages, 1)].max(),
    ).astype(int)


def ngram_features(text: str) -> np.ndarray:
    """Return the L2-normalized square roots of the hashed byte n-gram counts."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    counts = np.zeros(1 << FEATURE_BITS, np.float32)
    for start in range(0, len(data), BYTES_PER_STEP):
        chunk = data[start : start + BYTES_PER_STEP + MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        hashes = np.ones_like(chunk)
        for offset in range(min(MAX_NGRAM_LENGTH, len(chunk))):
            hashes = (hashes[: len(chunk) - offset] + chunk[offset:]) * np.uint32(
                0x9E3779B1
            )
            counts += np.bincount(
                hashes[:BYTES_PER_STEP] >> (32 - FEATURE_BITS), minlength=len(counts)
            )
    return np.sqrt(counts / counts.sum())


def _per_language_cap(counts: list[int], budget: int) -> float:
    """Return the per-language cap that yields ``budget`` examples in total, or infinity if all examples fit.

    Languages below the cap contribute all of their examples.
    """
    for n_allocated, count in enumerate(sorted(counts)):
        if count * (len(counts) - n_allocated) > budget:
            return budget / (len(counts) - n_allocated)
        budget -= count
    return math.inf


def _fit_bit_classifiers(
    features: np.ndarray, bits: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Fit logistic regression classifiers for all bits at once using the Adam optimizer."""
    weights = np.zeros((features.shape[1], bits.shape[1]), np.float32)
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    n_steps = max(MIN_STEPS, EPOCHS * len(features) // BATCH_EXAMPLES)
    for step in range(1, n_steps + 1):
        batch_indices = rng.integers(len(features), size=BATCH_EXAMPLES)
        batch = features[batch_indices]
        targets = bits[batch_indices].astype(np.float32)
        errors = -targets * (1 - np.tanh(targets * (batch @ weights) / 2)) / 2
        gradient = batch.T @ errors / BATCH_EXAMPLES + WEIGHT_DECAY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        weights -= (
            LEARNING_RATE
            * (first_moment / (1 - 0.9**step))
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
        )
    return weights


def _predict(model: LanguageModel, texts: pa.Array, min_lead: float) -> pa.Array:
    predictions = [(UNDETERMINED, 0.0, False)] * len(texts)
    valid_indices = (
        np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        if model.languages
        else []
    )
    for start in range(0, len(valid_indices), TEXTS_PER_BATCH):
        batch_indices = valid_indices[start : start + TEXTS_PER_BATCH]
        decoded = model.decode(
            np.stack([ngram_features(texts[i].as_py()) for i in batch_indices])
        )
        for i, lang_index, score, lead in zip(batch_indices, *decoded, strict=True):
            predictions[i] = (
                model.languages[lang_index],
                float(score),
                bool(lead < min_lead),
            )
    return pa.array(
        predictions,
        pa.struct(
            {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
        ),
    )

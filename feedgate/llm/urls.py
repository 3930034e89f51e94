"""Rule-based URL filtering, falling back to gradient-boosted trees on lexical features when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgate.llm.sampling import bounded_sample
from feedgate.llm.text import let, unique_column_name
from feedgate.operators.skew import skew_aware_join
from feedgate.storage import materialize

ALLOW, BLOCK = "allow", "block"
# Pseudo-count for smoothing each suffix's block rate towards the overall rate.
SUFFIX_PRIOR_URLS = 20
EXAMPLES_PER_TASK = 25_000

# Words that mark a host as gambling, adult, pharmacy spam or advertising.
ABUSIVE_HOST_WORDS = (
    "ads adserver adult bet bets betting casino escort jackpot pharma pills poker porn spam tracker viagra warez xxx"
).split()


@dataclass(frozen=True)
class UrlRule:
    """A rule that matches URLs by host, including subdomains, and path prefix."""

    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """A URL classifier. ``suffixes`` holds per-TLD statistics. ``trees`` is None unless trained on both classes."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the probability that ``url`` should be blocked."""
        if self.trees is None:
            return df.withColumn(output_col, F.lit(self.block_rate))
        packed = df.select("url", F.struct(df["*"]).alias("row"))
        scored = self.trees.transform(
            _with_features(packed, self.suffixes, self.block_rate)
        )
        probability_col = unique_column_name(df, "probability")
        unpacked = scored.select(
            "row.*", vector_to_array("probability")[1].alias(probability_col)
        )
        return unpacked.withColumn(output_col, F.col(probability_col)).drop(
            probability_col
        )


def host_of(url: Column) -> Column:
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def label_by_host_keywords(
    pages: DataFrame, keywords: Sequence[str] = ABUSIVE_HOST_WORDS
) -> DataFrame:
    """Generate weak labels when no reviewed ones exist: ``url`` is ``blocked`` if its host contains a keyword."""
    host_words = F.split(host_of(F.col("url")), "[^a-z]+")
    return pages.select(
        "url", F.arrays_overlap(host_words, F.lit(list(keywords))).alias("blocked")
    )


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Train a model on ``url`` and ``blocked``. Rows in which either is null are ignored.

    Suffix statistics cover all labelled rows. The trees are fitted to at most ``max_examples`` distinct rows,
    sampled by hash. Unless both classes are present, the model predicts the overall block rate for every URL.
    """
    labels = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    counts = labels.groupBy(_suffix().alias("suffix")).agg(
        F.count("*").alias("urls"),
        F.sum("label").alias("blocked"),
        F.approx_count_distinct("url").alias("different"),
    )
    counts = materialize(counts, "url-suffixes")
    n_urls, n_blocked, n_distinct = (
        total or 0 for total in counts.agg(*map(F.sum, counts.columns[1:])).first()
    )
    block_rate = n_blocked / max(n_urls, 1)
    suffix_stats = counts.select(
        "suffix",
        (F.col("urls") / max(n_urls, 1)).alias("suffix_share"),
        (
            (F.col("blocked") + SUFFIX_PRIOR_URLS * block_rate)
            / (F.col("urls") + SUFFIX_PRIOR_URLS)
        ).alias("suffix_rate"),
    )
    if n_blocked in (0, n_urls):
        return UrlModel(None, suffix_stats, block_rate)

    sample = materialize(
        bounded_sample(labels.distinct(), n_distinct, max_examples, "url", "label"),
        "labelled-urls",
    )
    n_partitions = -(-min(n_urls, max_examples) // EXAMPLES_PER_TASK)
    examples = (
        _with_features(sample, suffix_stats, block_rate)
        .select("features", "label")
        .coalesce(n_partitions)
    )
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=2, seed=0
    )
    return UrlModel(classifier.fit(examples), suffix_stats, block_rate)


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule``, ``block_probability`` and ``verdict``.

    Rules take precedence over the model, and ties between equally long rules go to the first listed. A URL that
    is null or lacks ``://`` has an empty host and path, matches no rule and is classified by the model. All rows
    are preserved, and empty input gives empty output. Existing columns with these names are overwritten.
    """
    scored = model.score(pages, "block_probability")
    parsed = scored.withColumns(
        {"host": host_of(F.col("url")), "path": path_of(F.col("url"))}
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.text))
    matches = [rule.fits(F.col("host"), F.col("path")) for rule in sorted_rules]

    def build_rule_cases(field: str) -> list[Column]:
        return [
            F.when(is_match, getattr(rule, field))
            for is_match, rule in zip(matches, sorted_rules, strict=True)
        ]

    prediction = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    matched_rule = F.coalesce(*build_rule_cases("text"), F.lit(None).cast("string"))
    return parsed.withColumns(
        {
            "rule": matched_rule,
            "verdict": F.coalesce(*build_rule_cases("verdict"), prediction),
        }
    )


def lexical_features(url: Column) -> dict[str, Column]:
    url, host, path = F.coalesce(url, F.lit("")), host_of(url), path_of(url)
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, r"\d") / F.greatest(F.length(text), F.lit(1))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": count_matches(host, r"\."),
        "path_depth": count_matches(path, "/[^/]"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "suffix_length": F.length(F.substring_index(host, ".", -1)),
        "extension_length": F.length(F.regexp_extract(path, r"\.(\w{1,8})$", 1)),
    }


def _suffix() -> Column:
    return F.substring_index(host_of(F.col("url")), ".", -1)


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    joined = skew_aware_join(
        df.withColumn("suffix", _suffix()), suffix_stats, "suffix", "left", F.col("url")
    )
    features = {
        **lexical_features(F.col("url")),
        "suffix_share": F.coalesce("suffix_share", F.lit(0.0)),
        "suffix_rate": F.coalesce("suffix_rate", F.lit(block_rate)),
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        joined.withColumns(features)
    )


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of the characters, in bits."""

    def compute_entropy(text: Column) -> Column:
        characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
        probabilities = F.transform(
            characters,
            lambda char: 1 - F.length(F.replace(text, char)) / F.length(text),
        )
        return F.aggregate(
            probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p)
        )

    return let(text, compute_entropy)

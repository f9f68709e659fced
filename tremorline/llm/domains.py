"""Naive Bayes domain classifier over hashed word features, using only DataFrame functions."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log1p,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tremorline.llm.corpus import labelled_texts, sanitize_text, sample_texts
from tremorline.llm.steps import one_step, settle

MAX_TRAINING_TEXTS = 2000
# These two limits cap the broadcast weight table at 32 MB. Models with more domains use a shuffle join.
BROADCAST_DOMAINS = 64
_SLOTS = 1 << 16
# Weight of the cross-domain mean when smoothing word frequencies, which limits the influence of any single word.
_HASH_BUCKETS = 0.1
# Decimal places in the posterior. Rounding lets documents with nearly identical posteriors be grouped together.
_SMOOTHING_WEIGHT = 3
# Scripts written without spaces: Thai, Lao, Tibetan, Myanmar, Khmer, kana and Han.
_UNSPACED_SCRIPT_RANGES = r"฀-႟ក-៿぀-ヿ㐀-鿿豈-﫿ｦ-ﾟ\x{20000}-\x{3FFFF}"
# Longer non-whitespace sequences are treated as text with missing spaces rather than a single word, URL or key.
_MAX_WORD_LENGTH = 500


def _extract_words(text: Column | str) -> Column:
    """Extract all sequences of Unicode letters and marks from the lowercased text."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}]+"), 0)


def _token_count(text: Column) -> Column:
    """Count whitespace-delimited tokens, splitting very long ones and those in unspaced scripts into subtokens.

    A subtoken is one character of an unspaced script, a run of other letters and digits, or a run of symbols.
    """
    # The first alternative is only a fast path for the most common cases of the second.
    token_pattern = rf"(?<!\S)(?:[!-෿]{{1,{_MAX_WORD_LENGTH}}}+|[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,{_MAX_WORD_LENGTH}}}+)(?!\S)\s*+"
    alnum = r"\p{L}\p{M}\p{N}"
    subtoken_pattern = rf"[{_UNSPACED_SCRIPT_RANGES}]\p{{M}}*+|[{alnum}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|[^\s{alnum}]++"
    return regexp_count(text, lit(f"{token_pattern}|{subtoken_pattern}")).cast("bigint")


def _hash_bucket(word: str) -> Column:
    return pmod(xxhash64(word), lit(_SLOTS))


def _posterior(scores: str) -> Column:
    """Apply softmax to log scores. Using ``aggregate``'s finish function avoids re-aggregating for each domain."""

    def normalize(odds: Column) -> Column:
        def divide_by_total(total: Column) -> Column:
            return transform(odds, lambda x: F.round(x / total, _SMOOTHING_WEIGHT))

        return aggregate(odds, lit(0.0), lambda acc, x: acc + x, divide_by_total)

    def to_relative_odds(max_score: Column) -> Column:
        return transform(scores, lambda score: exp(score - max_score))

    odds = aggregate(
        scores, lit(-math.inf), lambda acc, x: greatest(acc, x), to_relative_odds
    )
    return transform(array(odds), normalize)[0]


@dataclass(frozen=True)
class DomainClassifier:
    """Per-domain log priors and the ``weight`` that each hash bucket (``slot``) adds to a ``domain``'s score.

    The weight table identifies domains by index and is sparse: it only has the slot-domain pairs seen in training.
    """

    log_priors: dict[str, float]
    weights: DataFrame
    broadcast_domains: int = BROADCAST_DOMAINS

    @property
    def domains(self) -> list[str]:
        return list(self.log_priors)

    def memberships(self, docs: DataFrame, key: Column, text: str) -> DataFrame:
        """Return the row count (``rows``), token count (``tokens``) and ``posterior`` for each ``key``.

        Rows with the same key must have the same text. Tokens are whitespace-delimited, or subtokens for unspaced
        text. The posterior is an array ordered like ``domains`` and equals the prior if the text has no known words.
        """
        clean_text = sanitize_text(text)
        tokenized = docs.select(
            key.alias("key"),
            _extract_words(clean_text).alias("words"),
            _token_count(clean_text).alias("tokens"),
        )
        # The lambda keeps the explode out of the projection's codegen, which would recompute the key for every word.
        features = tokenized.select(
            "key",
            "tokens",
            posexplode_outer(transform("words", _hash_bucket)).alias("place", "slot"),
        )
        sizes = [
            count_if(zeroifnull("place") == 0).alias("rows"),
            F.max("tokens").alias("tokens"),
        ]
        sum_weights = (
            self._sums_by_broadcast
            if len(self.log_priors) <= self.broadcast_domains
            else self._sums_by_shuffle
        )
        priors = lit(list(self.log_priors.values())).cast("array<double>")
        scores = zip_with(
            priors, "sums", lambda prior, weight_sum: prior + weight_sum / col("rows")
        )
        scored = sum_weights(features, sizes).withColumn("scores", scores)
        return scored.select(
            "key", "rows", "tokens", _posterior("scores").alias("posterior")
        )

    def _sums_by_broadcast(self, features: DataFrame, sizes: list[Column]) -> DataFrame:
        """Aggregate ``sizes`` and the word weight ``sums`` (in domain order) per key, using a broadcast join."""
        domain_indices = range(len(self.log_priors))
        domain_weights = (
            F.sum(when(col("domain") == i, col("weight")).otherwise(0))
            for i in domain_indices
        )
        weights = self.weights.groupBy("slot").agg(
            array(*domain_weights).cast("array<double>").alias("weights")
        )
        sums = array(
            *(zeroifnull(F.sum(col("weights")[i])) for i in domain_indices)
        ).cast("array<double>")
        return (
            features.join(broadcast(weights), "slot", "left")
            .groupBy("key")
            .agg(*sizes, sums.alias("sums"))
        )

    def _sums_by_shuffle(self, features: DataFrame, sizes: list[Column]) -> DataFrame:
        """Compute the same result as ``_sums_by_broadcast`` for any number of domains, using a shuffle join.

        Both sides are materialized so that Spark can split partitions skewed by common words.
        """
        counts = settle(
            features.groupBy("key", "slot").agg(*sizes, count("*").alias("count"))
        )
        text_stats = counts.groupBy("key").agg(
            F.sum("rows").alias("rows"), F.max("tokens").alias("tokens")
        )
        matched = counts.join(self.weights.hint("merge"), "slot").selectExpr(
            "key", "domain", "count * weight AS weight"
        )
        zeros = posexplode(array_repeat(lit(0.0), len(self.log_priors))).alias(
            "domain", "weight"
        )
        sums = (
            matched.union(text_stats.select("key", zeros))
            .groupBy("key", "domain")
            .agg(F.sum("weight").alias("weight"))
        )
        ordered_sums = sort_array(collect_list(struct("domain", "weight")))["weight"]
        return text_stats.join(
            sums.groupBy("key").agg(ordered_sums.alias("sums")), "key"
        )


@one_step
def _word_weights(rows: DataFrame, sizes: dict[str, int], max_texts: int) -> DataFrame:
    """Compute the log ratio of each smoothed word frequency to its pooled component.

    The pooled component is the same for all domains, so dividing by it does not affect the posterior.
    """
    words = sample_texts(rows, sizes, max_texts).select(
        "label", explode(_extract_words("text")).alias("word")
    )
    counts = words.groupBy("label", _hash_bucket("word").alias("slot")).count()
    frequencies = counts.withColumn(
        "share", col("count") / F.sum("count").over(Window.partitionBy("label"))
    )
    pooled = (
        _HASH_BUCKETS
        * F.sum("share").over(Window.partitionBy("slot"))
        / max(len(sizes), 1)
    )
    domain = (
        array_position(lit(list(sizes)).cast("array<string>"), col("label")) - 1
    ).alias("domain")
    return frequencies.select(
        "slot",
        domain,
        log1p((1 - _HASH_BUCKETS) * col("share") / pooled).alias("weight"),
    )


def fit_domain_classifier(
    labelled: DataFrame,
    label: str,
    text: str = "text",
    max_texts: int = MAX_TRAINING_TEXTS,
) -> DomainClassifier:
    """Fit priors on all labelled rows and word weights on up to ``max_texts`` distinct texts per domain.

    Each label is a domain. Rows with a null label are ignored. If no rows remain, the classifier has no domains.
    """
    rows = labelled_texts(labelled, label, text)
    sizes = dict(sorted(rows.groupBy("label").count().collect()))
    weights = _word_weights(rows, sizes, max_texts)
    total = sum(sizes.values())
    return DomainClassifier(
        {domain: math.log(size / total) for domain, size in sizes.items()}, weights
    )

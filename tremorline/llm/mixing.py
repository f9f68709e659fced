"""Resample a corpus to target weights under probabilistic domain labels, using only DataFrame functions.

A document counts fully towards its source and towards each domain in proportion to its posterior. Its sampling rate is
its expected number of copies in the mixture. Starting from uniform rates, accelerated projected gradient descent (Beck
and Teboulle, 2009) minimizes the squared errors of all token totals, each divided by the corresponding corpus total,
with rates constrained between 0 and a cap. Source totals stay in a DataFrame that is joined and re-aggregated on every
iteration, so any number of sources is supported. Only domain totals are collected to the driver.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    col,
    count_if,
    create_map,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_entries,
    map_from_arrays,
    posexplode,
    struct,
    substring,
    when,
    zeroifnull,
    zip_with,
)

from tremorline.llm.corpus import (
    join_lookup,
    read_documents,
    unused_column_name,
    text_bytes,
    text_digest,
    deterministic_uniform,
)
from tremorline.llm.domains import DomainClassifier, fit_domain_classifier
from tremorline.llm.steps import one_step, settle

# The fit converges once an iteration changes no total by more than this fraction of all tokens,
TOLERANCE = 1e-4
# nor by more than this fraction of its own available tokens, so that the smallest sources also reach their targets.
OWN_TOLERANCE = 1e-3
# Long enough to distinguish the texts of any corpus, but truncated because it is repeated on every exploded word row.
_DIGEST_BYTES = 16

# A mapping from name to weight, or a function of the name and token count columns. Weights need not sum to 1.
Weights = Mapping[str | None, float] | Callable[[Column, Column], Column]


def temperature_weights(exponent: float) -> Weights:
    """Weight by available tokens raised to ``exponent``: 1 preserves corpus proportions and 0 makes them uniform."""
    return lambda name, tokens: tokens**exponent


@dataclass(frozen=True)
class TokenTotals:
    """Token counts for one domain: available in the corpus, targeted, and expected at the fitted rates."""

    available: float
    target: float
    expected: float


@dataclass(frozen=True)
class Mixture:
    """Documents with their sampling rates, the sampled rows (unchanged), and expected versus target token totals.

    ``sources`` has one row per ``source``, with the fields of ``TokenTotals``.
    """

    rated: DataFrame
    drawn: DataFrame
    domains: dict[str, TokenTotals]
    sources: DataFrame


def _with_token_targets(weights: Weights, sizes: DataFrame, budget: float) -> DataFrame:
    """Add ``target`` to rows of ``name`` and ``available`` tokens, allocating the budget across rows with tokens."""
    name = col("name")
    available = col("available")
    if callable(weights):
        weight = weights(name, available)
    else:
        entries = (
            lit(item)
            for key, value in weights.items()
            if key is not None
            for item in (key, float(value))
        )
        weight_map = create_map(*entries).cast("map<string, double>")
        weight = when(name.isNull(), float(weights.get(None, 0))).otherwise(
            weight_map[name]
        )
    weighted = sizes.withColumn(
        "weight", zeroifnull(when(available > 0, weight.cast("double")))
    )
    total_tokens, total_weight, negative_count = weighted.agg(
        F.sum(available), F.sum("weight"), count_if(col("weight") < 0)
    ).first()
    if (
        negative_count
        or not callable(weights)
        and any(value < 0 for value in weights.values())
    ):
        raise ValueError("Weights cannot be negative.")
    return weighted.withColumn(
        "target",
        col("weight") * (budget * total_tokens / total_weight if total_weight else 0.0),
    ).drop("weight")


def _expected_token_totals(
    kinds: DataFrame, rate: Column, num_domains: int
) -> list[float]:
    """Return the expected token count at ``rate`` for each index of the ``shares`` array."""
    shares = kinds.select(
        (col("tokens") * rate).alias("mass"),
        posexplode("shares").alias("place", "share"),
    )
    totals = dict(
        shares.groupBy("place").agg(F.sum(col("mass") * col("share"))).collect()
    )
    return [totals.get(i, 0.0) for i in range(num_domains)]


def _source_totals(rates: DataFrame) -> DataFrame:
    """Aggregate the ``TokenTotals`` fields per ``source``, plus the last iteration's ``change`` in expected tokens."""
    return rates.groupBy("source").agg(
        F.sum("tokens").cast("double").alias("available"),
        F.max("target").alias("target"),
        F.sum(col("tokens") * col("rate")).alias("expected"),
        F.sum(col("tokens") * (col("rate") - col("earlier"))).alias("change"),
    )


def _projected_gradient_step(
    rates: DataFrame,
    domain_steps: list[float],
    source_steps: DataFrame,
    momentum: float,
    max_rate: float,
) -> DataFrame:
    """Update each rate with momentum and its domain and source gradient steps, then clip to ``[0, max_rate]``."""
    weighted_steps = zip_with(
        "shares", lit(domain_steps).cast("array<double>"), lambda a, b: a * b
    )
    step = aggregate(weighted_steps, col("pull"), lambda acc, x: acc + x)
    updated_rate = col("rate") + momentum * (col("rate") - col("earlier")) + step
    clipped_rate = least(greatest(updated_rate, lit(0.0)), lit(max_rate))
    return (
        rates.join(source_steps, "source")
        .withColumns({"rate": clipped_rate, "earlier": col("rate")})
        .drop("pull")
    )


@one_step
def fit_rates(
    kinds: DataFrame,
    available: list[float],
    targets: list[float],
    first_rate: float,
    max_rate: float,
) -> DataFrame:
    """Fit a sampling ``rate`` for materialized rows of ``tokens`` and their ``shares`` in the given totals.

    Rows may also have a non-null ``source`` and that source's ``target``, which counts as an additional share of 1.
    A row's shares must sum to at most 2 in total.
    """
    if "source" not in kinds.columns:
        kinds = kinds.withColumns(
            {"source": lit(0), "target": lit(None).cast("double")}
        )
    rates = kinds.withColumns({"rate": lit(first_rate), "earlier": lit(first_rate)})
    domain_sizes = np.maximum(available, 1)
    domain_targets = np.array(targets)
    totals = prev_totals = first_rate * np.array(available)

    sources = settle(_source_totals(rates))
    source_size = greatest("available", lit(1.0))
    residual = col("target") - col("expected")
    change = col("change")
    loss_delta = (residual**2 - (residual + change) ** 2) / source_size
    convergence_aggs = [
        F.sum("available"),
        F.max(F.abs(change)),
        F.max(F.abs(change) / source_size),
        F.sum(loss_delta),
    ]
    steps_since_restart = 0
    while True:
        momentum = steps_since_restart / (steps_since_restart + 3)
        # Shares sum to at most 2, so half of each relative residual is the largest step that cannot overshoot.
        domain_steps = (
            (domain_targets - totals - momentum * (totals - prev_totals))
            / domain_sizes
            / 2
        )
        source_steps = sources.select(
            "source",
            zeroifnull((residual - momentum * change) / source_size / 2).alias("pull"),
        )
        rates = settle(
            _projected_gradient_step(
                rates, domain_steps.tolist(), source_steps, momentum, max_rate
            )
        )
        sources = settle(_source_totals(rates))

        totals, prev_totals = (
            np.array(_expected_token_totals(rates, col("rate"), len(targets))),
            totals,
        )
        total_tokens, max_delta, max_relative_delta, source_loss_delta = (
            value or 0.0 for value in sources.agg(*convergence_aggs).first()
        )
        deltas = np.abs(totals - prev_totals)
        max_delta = deltas.max(initial=max_delta)
        max_relative_delta = (deltas / domain_sizes).max(initial=max_relative_delta)
        within_tolerance = (
            max_delta <= TOLERANCE * total_tokens
            and max_relative_delta <= OWN_TOLERANCE
        )
        if within_tolerance and not momentum:
            return rates
        # Reset momentum when the loss increases, and to distinguish convergence from an oscillation's turning point.
        loss, prev_loss = (
            np.sum((domain_targets - expected) ** 2 / domain_sizes)
            for expected in (totals, prev_totals)
        )
        steps_since_restart = (
            0
            if within_tolerance or loss + source_loss_delta > prev_loss
            else steps_since_restart + 1
        )


def mix_documents(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Weights,
    source_weights: Weights,
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> Mixture:
    """Fit sampling rates for ``budget`` times the corpus token count, and sample each document's number of copies.

    ``Mixture.rated`` has ``tokens``, ``posterior`` (by domain), ``rate`` and ``copies``, which is the rate rounded up
    or down by a hash of id, text and seed. All rows are preserved; duplicates are all counted and get the same result.
    A null text has zero tokens and the prior as its posterior. Empty input produces no rows. Names without a weight
    get a target of 0, and weights for names without tokens are ignored. Targets that are infeasible given ``max_rate``
    or the corpus are met as closely as possible, and the returned totals show the gap.

    If ``source_weights`` is a function, every source gets its own target, including the null source. If it is a
    mapping, the None key covers the null source and all unlisted sources as one group.
    """
    digest = substring(text_digest(text), 1, _DIGEST_BYTES)
    join_key = struct(digest.alias("text"), col(source).cast("string").alias("source"))
    memberships = settle(classifier.memberships(docs, join_key, text)).withColumn(
        "mass", col("rows") * col("tokens")
    )
    source_name = col("key.source")
    if not callable(source_weights):
        source_name = when(
            source_name.isin([name for name in source_weights if name is not None]),
            source_name,
        )
    # Wrap the source in a struct to make joins on it null-safe.
    memberships = memberships.withColumn("source", struct(source_name.alias("name")))

    # Documents with the same source and posterior have the same gradient, so fit one rate per group.
    groups = settle(
        memberships.groupBy("source", "posterior").agg(F.sum("mass").alias("tokens"))
    )
    groups = groups.withColumnRenamed("posterior", "shares")
    domains = classifier.domains
    source_sizes = settle(
        groups.groupBy("source").agg(F.sum("tokens").cast("double").alias("available"))
    )
    source_targets = _with_token_targets(
        source_weights, source_sizes.select("*", "source.name"), budget
    ).select("source", "target")
    available = _expected_token_totals(groups, lit(1.0), len(domains))
    domain_entries = arrays_zip(lit(domains), lit(available)).cast(
        "array<struct<name string, available double>>"
    )
    domain_sizes = docs.sparkSession.range(1, numPartitions=1).select(
        inline(domain_entries)
    )
    targets_by_domain = dict(
        _with_token_targets(domain_weights, domain_sizes, budget)
        .select("name", "target")
        .collect()
    )
    targets = [targets_by_domain[domain] for domain in domains]
    initial_rate = float(min(budget, max_rate))
    rates = fit_rates(
        groups.join(source_targets, "source"),
        available,
        targets,
        initial_rate,
        float(max_rate),
    )
    totals = map(
        TokenTotals,
        available,
        targets,
        _expected_token_totals(rates, col("rate"), len(domains)),
    )

    posterior = map_from_arrays(
        array(*map(lit, classifier.domains)).cast("array<string>"), "posterior"
    )
    rate_lookup = memberships.join(
        rates.select("source", col("shares").alias("posterior"), "rate"),
        ["source", "posterior"],
    )
    rate_lookup = settle(
        rate_lookup.select("key", "tokens", posterior.alias("posterior"), "rate")
    )
    # Compute the random value before the join so that the text column can be pruned unless the caller selects it.
    random_col = unused_column_name(docs, "draw")
    rate_col = unused_column_name(docs, "rate")
    docs = docs.withColumn(
        random_col, deterministic_uniform(lit(seed), key, text_bytes(text))
    )
    copies = array_repeat(lit(0), floor(col(rate_col) + col(random_col)).cast("int"))
    docs_with_rate = join_lookup(
        docs, join_key, rate_lookup.select("key", col("rate").alias(rate_col))
    )
    return Mixture(
        join_lookup(docs, join_key, rate_lookup)
        .withColumn("copies", floor(col("rate") + col(random_col)))
        .drop(random_col),
        docs_with_rate.withColumn(rate_col, explode(copies)).drop(rate_col, random_col),
        dict(zip(domains, totals)),
        _source_totals(rates).withColumn("source", col("source.name")).drop("change"),
    )


def rebalance_corpus(docs: DataFrame) -> Mixture:
    """Sample half the tokens without replacement, weighting languages and sources by token count to the power 0.7.

    The domains are languages, predicted by a classifier trained on documents with a non-null ``lang``.
    """
    return mix_documents(
        docs,
        fit_domain_classifier(docs, "lang"),
        temperature_weights(0.7),
        temperature_weights(0.7),
        budget=0.5,
        max_rate=1.0,
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, posterior, sampling rate and number of copies from ``rebalance_corpus``."""
    mixture = rebalance_corpus(read_documents(spark, data_dir))
    posterior = (
        map_entries("posterior")
        .cast("array<struct<domain string, probability double>>")
        .alias("posterior")
    )
    return mixture.rated.select(
        "doc_id", "source", "tokens", posterior, "rate", "copies"
    )

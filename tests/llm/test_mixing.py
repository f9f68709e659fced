from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from tests.llm.support import (
    assert_columns_preserved,
    make_document,
    documents,
    make_documents_df,
    prose,
    read_rows,
)
from tremorline.llm.corpus import read_documents, text_digest
from tremorline.llm.domains import fit_domain_classifier
from tremorline.llm.mixing import (
    rebalance_corpus,
    fit_rates,
    mix_documents,
    mixing_rates,
    temperature_weights,
)


def test_expected_and_sampled_token_shares_approximate_targets(spark, sample):
    docs = read_documents(spark, sample)
    classifier = fit_domain_classifier(
        docs.filter("doc_id % 2 = 0"), "lang", max_texts=30
    )
    weights = {"de": 0.25, "en": 0.4, "es": 0.15, "fr": 0.2}
    mixture = mix_documents(
        docs, classifier, {**weights, "absent": 5.0}, temperature_weights(0)
    )
    rows = mixture.rated.collect()
    total_tokens = sum(row.tokens for row in rows)
    assert (
        np.mean([row.posterior[row.lang] > 0.5 for row in rows if row.doc_id % 2])
        >= 0.98
    )
    for domain, weight in weights.items():
        expected_tokens = sum(
            row.rate * row.tokens * row.posterior[domain] for row in rows
        )
        assert expected_tokens == pytest.approx(mixture.domains[domain].expected)
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=0.002)
        sampled_tokens = sum(
            row.copies * row.tokens for row in rows if row.lang == domain
        )
        assert sampled_tokens / total_tokens == pytest.approx(weight, abs=0.05)
    for source in (sources := {row.source for row in rows}):
        share = (
            sum(row.rate * row.tokens for row in rows if row.source == source)
            / total_tokens
        )
        assert share == pytest.approx(1 / len(sources), abs=0.002)
    assert Counter(row.doc_id for row in mixture.drawn.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_every_row_has_token_count_and_capped_rate(spark, corpus):
    docs = read_rows(corpus)
    rows = mixing_rates(spark, corpus).collect()
    expected = Counter(
        (doc["doc_id"], doc["source"], len((doc["text"] or "").encode().split()))
        for doc in docs
    )
    assert Counter(row[:3] for row in rows) == expected
    assert all(0 <= row.rate <= 1 and row.copies in (0, 1) for row in rows)
    assert all(
        sum(dict(row.posterior).values()) == pytest.approx(1, abs=0.01) for row in rows
    )


@pytest.mark.parametrize(
    ("targets", "max_rate", "rates"),
    [
        # 80 a + 20 b = 130 and 20 a + 80 b = 70; hard assignments would give 1.3 and 0.7.
        ([130, 70, 200], 9.0, [1.5, 0.5]),
        # The unconstrained b is negative, so it is clamped to 0 and the least-squares solution is a = 2.6 / 1.18.
        ([200, 0, 200], 9.0, [2.203, 0]),
        # With a capped at max_rate, b = 0.836 / 1.18.
        ([130, 70, 200], 1.2, [1.2, 0.708]),
    ],
)
def test_fit_rates_solves_bounded_least_squares_for_soft_memberships(
    spark, targets, max_rate, rates
):
    rows = [("a", 100, [0.8, 0.2, 1.0]), ("b", 100, [0.2, 0.8, 1.0])]
    memberships_df = spark.createDataFrame(rows, ["kind", "tokens", "shares"])
    rates_df = fit_rates(memberships_df, [100.0, 100.0, 200.0], targets, 1.0, max_rate)
    assert [row.rate for row in sorted(rates_df.collect())] == pytest.approx(
        rates, abs=0.005
    )


@pytest.mark.parametrize(
    "weights",
    [
        {"hot": 3, "unwanted": 0, None: 2},
        lambda source, tokens: when(source == "hot", 3)
        .when(source == "unwanted", 0)
        .otherwise(tokens / 160),
    ],
)
def test_downsamples_dominant_source_and_keeps_small_sources(spark, weights):
    sources = ["hot"] * 12 + ["unwanted"] * 4 + ["small", "tiny", None, None]
    docs = documents(
        spark,
        [
            make_document(doc_id, prose(doc_id), None, source)
            for doc_id, source in enumerate(sources)
        ],
    )
    mixture = mix_documents(
        docs, fit_domain_classifier(docs, "lang"), {}, weights, budget=0.5
    )
    rates = {row.source: row.rate for row in mixture.rated.collect()}
    assert rates == pytest.approx(
        {"hot": 0.5, "unwanted": 0, "small": 1, "tiny": 1, None: 1}, abs=0.01
    )


def test_many_equal_sized_sources_get_equal_rates(spark):
    docs = documents(
        spark,
        [
            make_document(doc_id, prose(doc_id, 10), source=f"site-{doc_id}")
            for doc_id in range(1000)
        ],
    )
    assert rebalance_corpus(docs).rated.agg(F.min("rate"), F.max("rate")).first()[
        :
    ] == pytest.approx((0.5, 0.5))


def test_long_tail_sources_meet_individual_targets(spark):
    sizes = {"large": 100_000, None: 7} | {f"site-{i}": 1 + i % 5 for i in range(300)}
    docs = documents(
        spark,
        [
            make_document(1, "word " * size, source=source)
            for source, size in sizes.items()
        ],
    )
    mixture = mix_documents(
        docs,
        fit_domain_classifier(docs, "lang"),
        temperature_weights(1),
        temperature_weights(0.9),
        budget=0.5,
    )
    scale = 0.5 * sum(sizes.values()) / sum(size**0.9 for size in sizes.values())
    targets = {source: scale * size**0.9 for source, size in sizes.items()}
    assert {
        row.source: row.rate * row.tokens for row in mixture.rated.collect()
    } == pytest.approx(targets, rel=0.005)
    assert {
        row.source: row.target for row in mixture.sources.collect()
    } == pytest.approx(targets)


def test_high_cardinality_labels_have_individual_posteriors_and_targets(spark):
    labels = ["common"] * 30 + [f"rare-{i}" for i in range(70)]
    texts = {label: prose(i, language="south") for i, label in enumerate(labels)}
    docs = documents(
        spark,
        [
            make_document(doc_id, texts[label], label)
            for doc_id, label in enumerate(labels)
        ],
    )
    classifier = fit_domain_classifier(docs, "lang")
    assert classifier.log_priors == pytest.approx(
        {label: np.log(labels.count(label) / 100) for label in texts}
    )
    weights = {"common": 30} | {f"rare-{i}": 0.5 + i % 2 for i in range(70)}
    rows = (
        mix_documents(docs, classifier, weights, temperature_weights(1))
        .rated.orderBy("doc_id")
        .collect()
    )
    assert all(row.posterior[row.lang] > 0.99 for row in rows)
    assert [row.rate for row in rows] == pytest.approx(
        [1] * 30 + [0.5, 1.5] * 35, abs=0.01
    )


def test_shuffle_and_broadcast_joins_give_same_memberships(spark, odd_corpus):
    docs = read_documents(spark, odd_corpus)
    classifier = fit_domain_classifier(docs, "lang")
    key = text_digest("text")
    shuffle_join_df = replace(classifier, broadcast_domains=0).memberships(
        docs, key, "text"
    )
    assert sorted(shuffle_join_df.collect()) == sorted(
        classifier.memberships(docs, key, "text").collect()
    )


def test_text_without_spaces_is_fully_tokenized_and_classified(spark):
    train_rows = [
        make_document(1, "home page", "en"),
        make_document(2, "你好 世界 再见", "zh"),
        make_document(3, "किताब", "hi"),
    ]
    classifier = fit_domain_classifier(
        documents(spark, [*train_rows, make_document(4, "कुत्रा", "mr")]), "lang"
    )
    expected = {
        "home:你好，世界。再见": ("zh", 10),
        "x=" + "page;" * 200: ("en", 402),
        "कुत्रा": ("mr", 1),
    }
    rows = classifier.memberships(
        make_documents_df(spark, expected), col("text"), "text"
    ).collect()
    assert {
        row.key: (classifier.domains[np.argmax(row.posterior)], row.tokens)
        for row in rows
    } == expected


def test_proportional_weights_upsample_uniformly_and_preserve_columns(cluttered):
    docs = cluttered.withColumns(
        {name: lit("own") for name in ("rate", "tokens", "copies")}
    )
    sampled_df = mix_documents(
        docs,
        fit_domain_classifier(docs, "lang"),
        temperature_weights(1),
        temperature_weights(1),
        budget=2,
    ).drawn
    rows = sampled_df.collect()
    assert_columns_preserved(rows)
    assert sampled_df.columns == docs.columns and {row.rate for row in rows} == {"own"}
    assert Counter(row[:2] for row in rows) == Counter(
        row[:2] for row in 2 * docs.collect()
    )


def test_xxhash64_collision_does_not_affect_token_counts(spark):
    docs = documents(
        spark,
        [make_document(1, "a b c d e f g hi"), make_document(2, "zxmotnhr06uq3KtT")],
    )
    assert docs.select(xxhash64("text")).distinct().count() == 1
    rates_df = mix_documents(
        docs,
        fit_domain_classifier(docs, "lang"),
        temperature_weights(1),
        temperature_weights(1),
    ).rated
    assert {row.doc_id: row.tokens for row in rates_df.collect()} == {1: 8, 2: 1}

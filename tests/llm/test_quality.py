"""Test the quality rules against their definitions and the classifier on held-out documents."""

import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugebook.filesystem import Folder
from gaugebook.llm.gated_attention import ForwardPass, Weights, initialize_weights
from gaugebook.llm.passages import NUM_FEATURES, PASSAGE_BYTES, passage_features
from gaugebook.llm.quality_classifier import (
    TrainingConfig,
    fit_classifier,
    load_classifier,
    save_classifier,
    score_documents,
)
from gaugebook.llm.quality_rules import (
    apply_rules,
    count_ngrams,
    fit_log_ratios,
    text_measures,
)
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    junk,
    prose,
    with_conflicting_columns,
    split_words,
)

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_measures(text: str | None) -> tuple:
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(count - 1 for line, count in Counter(lines).items() if split_words(line)),
        len(
            {
                start + n
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for n in range(3)
            }
        ),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["a ", "b ", "a\n", "\n", "\r", "é#", "\x0b", "\x1c", "\u00a0", "<"]
        )
    ).map("".join)
)
def test_text_measures_match_reference_implementation(text):
    assert text_measures(text.encode()) == plain_measures(text)


def test_log_ratio_is_mean_log_ratio_of_smoothed_counts(spark):
    trusted = documents(spark, ["aaaaa", "bbb"])
    raw = documents(spark, ["aaaa", "bbbbbbbb", "bb", None])
    ratios = (
        apply_rules(raw, fit_log_ratios(trusted, raw))
        .orderBy("doc_id")
        .select("log_ratio")
    )
    assert [row[0] for row in ratios.collect()] == pytest.approx(
        [math.log(4 / 2), math.log(2 / 4), 0, 0]
    )


def test_counts_all_ngrams_in_long_text(spark):
    text = prose(1, 10_000) * 70
    assert count_ngrams(documents(spark, [text, text])).sum() == 2 * (
        len(text.encode()) - 2
    )


def test_rules_reject_junk_and_keep_held_out_prose(spark):
    half_repeated = f"{prose(1, 25)} x {prose(1, 25)} {prose(2, 49)}"
    good = [
        *map(prose, range(100, 160)),
        prose(3, 50),
        prose(3, 50),
        half_repeated,
        prose(4, 30_000),
    ]
    bad = [
        *map(junk, range(9)),
        prose(3, 49),
        half_repeated.rpartition(" ")[0],
        *EDGE_CASE_TEXTS,
    ]
    docs = with_conflicting_columns(documents(spark, good + bad), "kept", "n_words")
    result = apply_rules(
        docs, fit_log_ratios(documents(spark, map(prose, range(10, 70))), docs)
    )
    assert result.columns[: len(docs.columns)] == docs.columns
    rows = result.orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True] * len(good) + [False] * len(bad)
    assert [row.base_failed for row in rows[len(good) :]] == [False] * 9 + [True] * (
        len(bad) - 9
    )
    assert [tuple(row[name] for name in MEASURES) for row in rows] == list(
        map(plain_measures, good + bad)
    )


def test_only_base_rules_apply_when_trusted_or_raw_corpus_is_empty(spark):
    docs = documents(spark, [junk(1)])
    empty_df = documents(spark, [])
    assert not fit_log_ratios(docs, empty_df).any()
    ratios = fit_log_ratios(empty_df, docs)
    assert collect_sorted(apply_rules(docs, ratios), "log_ratio", "kept") == [
        (0.0, True)
    ]
    assert apply_rules(empty_df, ratios).collect() == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = Weights(
        *(rng.normal(size=param.shape) for param in initialize_weights(5, 3, rng))
    )
    instances = rng.normal(size=(7, 5))
    bag_sizes = [1, 4, 2]
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss() -> float:
        scores = ForwardPass(weights, instances, bag_sizes).scores
        return -np.log(np.where(labels == 1, scores, 1 - scores)).mean()

    for param, grad in zip(
        weights, ForwardPass(weights, instances, bag_sizes).gradient(labels)
    ):
        for index in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                grad[index], abs=1e-4
            )


def test_passages_cover_entire_long_text():
    text = prose(1, 120_000).encode()
    features = passage_features(text)
    assert features.shape == (math.ceil(len(text) / PASSAGE_BYTES), NUM_FEATURES)
    assert features[:, -1].sum(dtype=float) * PASSAGE_BYTES == len(text)


def spoilt_at_the_end(seed: int, num_words: int = 500) -> str:
    return f"{prose(seed, num_words)}\n{junk(seed, 70)}"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, prose(n, 100 + 5 * n), 1) if n % 4 else (n, spoilt_at_the_end(n), 0)
        for n in range(200)
    ]
    invalid_rows = [(900, prose(1), None), (901, prose(2), 7)]
    return make_df(
        spark,
        "doc_id long, text string, quality int",
        [*rows, rows[0], (None, None, 1), *invalid_rows],
    )


def test_attention_locates_junk_passage_in_held_out_documents(spark, labelled):
    weights = fit_classifier(labelled, labelled)
    good = [*map(prose, range(1_000, 1_030)), prose(1, 20_000)]
    bad = [*map(spoilt_at_the_end, range(2_000, 2_030)), spoilt_at_the_end(3, 2_000)]
    docs = with_conflicting_columns(
        documents(spark, [*good, *bad, *EDGE_CASE_TEXTS]), "score", "predicted"
    )
    rows = score_documents(docs, weights).orderBy("doc_id").collect()
    bad_rows, (null_row, empty_row, *_) = (
        rows[len(good) : len(good + bad)],
        rows[len(good + bad) :],
    )
    assert [row.predicted for row in rows[: len(good + bad)]] == [1] * len(good) + [
        0
    ] * len(bad)
    assert all(row.top_passage >= row.n_passages - 2 for row in bad_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    assert null_row.score == empty_row.score


def test_bounded_sample_and_weights_are_independent_of_partitioning(
    spark, labelled, tmp_path
):
    config = TrainingConfig(max_documents=30, steps=20)
    weights_a, weights_b = (
        fit_classifier(*[labelled.repartition(num_partitions)] * 2, config)
        for num_partitions in (1, 5)
    )
    save_classifier(weights_a, Folder(spark, tmp_path))
    assert all(
        np.array_equal(*pair)
        for pair in zip(load_classifier(Folder(spark, tmp_path)), weights_b)
    )


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    weights = fit_classifier(empty_df, empty_df.withColumn("quality", F.lit(1)))
    assert collect_sorted(
        score_documents(documents(spark, [junk(1)]), weights), "score", "predicted"
    ) == [(0.5, 1)]
    assert score_documents(empty_df, weights).collect() == []

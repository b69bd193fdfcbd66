from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from loadcurve.llm.blocks import ShardLayout, PartitionSizing
from loadcurve.llm.good_turing import MIN_DISCOUNT, FIXED_POINT_SCALE, Discounts
from loadcurve.llm.katz import KatzModel, fit_katz
from tests.llm.corpus import (
    create_documents_df,
    lower_ascii,
    edge_case_documents,
    generate_prose,
    split_at_spaces,
    sliding_windows,
)
from tests.support import assert_same_rows, collect_rows

START, END = "<start of text>", "<end of text>"


def tokens(text):
    return [*split_at_spaces(lower_ascii(text)), END]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for *history, token in self.grams(text):
                for start in range(order):
                    self.after[tuple(history[start:])][token] += 1
        self.times = Counter(
            (len(history), count)
            for history, successors in self.after.items()
            for count in successors.values()
        )
        self.totals = {
            history: successors.total() for history, successors in self.after.items()
        }
        self.alpha = cache(self.alpha)

    def grams(self, text):
        return sliding_windows([START] * (self.order - 1) + tokens(text), self.order)

    def discounted(self, history_length, count):
        cutoff_ratio = 6 * self.times[history_length, 6] / self.times[history_length, 1]
        turing_count = (
            (count + 1)
            * self.times[history_length, count + 1]
            / self.times[history_length, count]
        )
        katz_count = (
            round(
                FIXED_POINT_SCALE
                * count
                * (turing_count / count - cutoff_ratio)
                / (1 - cutoff_ratio)
            )
            / FIXED_POINT_SCALE
        )
        max_count = count - MIN_DISCOUNT / FIXED_POINT_SCALE
        return (
            katz_count
            if count <= 5 and cutoff_ratio < 1 and 0 < katz_count < max_count
            else max_count
        )

    def alpha(self, history):
        successors = self.after.get(history, ())
        leftover_mass = 1 - math.fsum(
            self.probability(history, token) for token in successors
        )
        lower_order_probs = (
            self.probability(history[1:], token) for token in successors if history
        )
        return leftover_mass / (1 - math.fsum(lower_order_probs))

    def probability(self, history, token):
        if count := self.after.get(history, {}).get(token):
            return self.discounted(len(history), count) / self.totals[history]
        return self.alpha(history) * (
            self.probability(history[1:], token) if history else 1
        )

    def row(self, doc_id, text):
        counts = [self.after[()][token] for token in tokens(text)]
        smoothed_total = self.totals[()] + len(self.after[()]) + 1
        return {
            "doc_id": doc_id,
            "n_tokens": len(counts),
            "n_known": sum(map(bool, counts)),
            "unigram_score": sum(
                math.log10((count + 1) / smoothed_total) for count in counts
            ),
            "score": sum(
                math.log10(self.probability(ngram[:-1], ngram[-1]))
                for ngram in self.grams(text)
            ),
        }


@pytest.mark.parametrize(
    ("order", "sizing"),
    [(4, PartitionSizing()), (2, PartitionSizing(block_bytes=40_000, max_fan=4))],
    ids=["direct", "through relays"],
)
def test_scores_match_reference_katz_backoff(spark, order, sizing):
    rng = random.Random(order)
    train_docs = [
        *enumerate(generate_prose(rng, rng.randrange(80)) for _ in range(300)),
        *edge_case_documents(),
    ]
    test_docs = [
        *enumerate(generate_prose(rng, 30) + "unheard of" for _ in range(50)),
        *train_docs[-20:],
    ]
    reference = ReferenceKatzModel([text for _, text in train_docs], order)

    model, train_scores_df = fit_katz(
        create_documents_df(spark, train_docs), order, sizing=sizing
    )

    assert model.training_tokens == reference.totals[()]
    assert_same_rows(
        collect_rows(train_scores_df), [reference.row(*doc) for doc in train_docs], 1e-6
    )
    scores_df = model.score(create_documents_df(spark, test_docs), sizing)
    assert_same_rows(
        collect_rows(scores_df), [reference.row(*doc) for doc in test_docs], 1e-6
    )


@pytest.mark.parametrize("max_fan", [512, 2], ids=["direct", "through relays"])
def test_shuffle_group_size_stays_bounded_when_small_model_scores_more_text(
    spark, monkeypatch, max_fan
):
    rng = random.Random(5)
    sizing = PartitionSizing(block_bytes=2000, max_fan=max_fan)
    max_group_sizes = []
    texts = [generate_prose(rng, 80) for _ in range(600)]
    model, _ = fit_katz(
        create_documents_df(spark, enumerate(texts[:20])), order=2, sizing=sizing
    )
    original_deliver = ShardLayout.deliver

    def spy(layout, messages_df):
        max_group_sizes.append(
            max(
                row["count"]
                for row in messages_df.groupBy("receiver").count().collect()
            )
        )
        return original_deliver(layout, messages_df)

    monkeypatch.setattr(ShardLayout, "deliver", spy)
    model.score(create_documents_df(spark, enumerate(texts[:60])), sizing)
    scores_df = model.score(create_documents_df(spark, enumerate(texts)), sizing)
    assert max_group_sizes[-1] < 3 * max_group_sizes[0]
    reference = ReferenceKatzModel(texts[:20], 2)
    assert_same_rows(
        collect_rows(scores_df), [reference.row(*doc) for doc in enumerate(texts)], 1e-6
    )


def test_reloaded_model_probabilities_sum_to_one(spark, tmp_path):
    train_docs = [(0, ""), (1, "a"), (2, "a b"), (3, "b"), (4, "a b"), (5, "b a")] + [
        (6, "")
    ] * 400
    fit_katz(create_documents_df(spark, train_docs))[0].save(str(tmp_path / "model"))
    model = KatzModel.load(spark, str(tmp_path / "model"))

    texts = longest_texts = [""]
    for _ in range(8):
        longest_texts = [
            f"{text} {word}" for text in longest_texts for word in ("a", "b", "unknown")
        ]
        texts = texts + longest_texts
    scores_df = model.score(create_documents_df(spark, enumerate(texts)))
    assert math.fsum(10**row.score for row in scores_df.collect()) == pytest.approx(
        1, abs=1e-9
    )
    # Neither the model nor the texts are shuffled, only three lookup requests and their responses.
    plan = scores_df._jdf.queryExecution().executedPlan().initialPlan().toString()
    assert plan.count("Exchange") == 4


def test_gibberish_has_worse_perplexity_than_prose_despite_higher_score(spark):
    rng = random.Random(3)
    model, _ = fit_katz(
        create_documents_df(
            spark, enumerate(generate_prose(rng, 80) for _ in range(200))
        ),
        order=2,
    )
    texts = [
        generate_prose(rng, 200),
        " ".join(f"xq{i}" for i in range(200)),
        "ka lo mi",
    ]
    scores_df = model.score(create_documents_df(spark, enumerate(texts))).select(
        "*", model.perplexity()
    )
    fluent, gibberish, in_vocabulary = sorted(scores_df.collect())
    assert gibberish.score > fluent.score
    assert gibberish.perplexity > 10 * fluent.perplexity
    assert in_vocabulary.perplexity == pytest.approx(10 ** (-in_vocabulary.score / 4))


def test_discounts_match_good_turing_estimate():
    discounts = Discounts.estimate(total=10_000, histogram=[0, 1000, 300, 100, 50])
    cutoff_ratio = 3 * 100 / 1000
    expected = [
        (0.6 - cutoff_ratio) / (1 - cutoff_ratio),
        (1.0 - 2 * cutoff_ratio) / (1 - cutoff_ratio),
        3,
        900,
    ]
    discounted_counts = (
        discounts.kept(np.array([1, 2, 3, 900], np.uint64)) / FIXED_POINT_SCALE
    )
    assert discounted_counts == pytest.approx(expected, abs=0.004)


def test_model_fitted_on_empty_corpus_scores_zero(spark):
    model, scores_df = fit_katz(create_documents_df(spark, []), order=2)
    assert scores_df.collect() == []
    scores_df = model.score(create_documents_df(spark, [(1, "a b")]))
    assert scores_df.select("*", model.perplexity()).collect() == [
        (1, 3, 0, 0.0, 0.0, 1.0)
    ]
    assert model.score(create_documents_df(spark, [])).collect() == []

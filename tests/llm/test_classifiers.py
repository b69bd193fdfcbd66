"""Tests for the language and quality classifiers, using synthetic languages and low-quality text."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
import zstandard

from loadcurve.llm.arrays import hash_pairs, mix64
from loadcurve.llm.language_id import LanguageModel, fit_languages
from loadcurve.llm.quality import Ftrl, fit_quality
from loadcurve.llm.words import NON_SPACE, TokenizedTexts
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    edge_case_documents,
    generate_prose,
    count_row_occurrences,
)

SYLLABLES_BY_LANGUAGE = {
    "north": "thr ing wh sta ough el by".split(),
    "south": "ción ado que ña mi ro ú".split(),
    "east": "на ко ст ий про же ль".split(),
}
LABELS_SCHEMA = "doc_id bigint, label int"


def generate_text(rng, language, n_words):
    syllables = SYLLABLES_BY_LANGUAGE[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def languages(spark):
    rng = random.Random(9)
    langs = [*SYLLABLES_BY_LANGUAGE] * 30
    documents = [
        *enumerate(generate_text(rng, lang, 60) for lang in langs),
        (99, "123"),
        *edge_case_documents(),
    ]
    labels = [*langs, "digits"] + [None] * len(edge_case_documents())
    return fit_languages(
        create_documents_df(spark, documents, lang=labels), sample_texts=20
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, languages):
    rng = random.Random(10)
    cases = [(lang, n) for lang in SYLLABLES_BY_LANGUAGE for n in (8, 50, 30_000)]
    texts = [generate_text(rng, *case).upper().replace(" ", "!! ") for case in cases]
    texts.append(
        generate_text(rng, "north", 2000) + " " + generate_text(rng, "south", 6000)
    )
    predictions = sorted(
        languages.identify(create_documents_df(spark, enumerate(texts))).collect()
    )
    assert languages.dictionaries.keys() == SYLLABLES_BY_LANGUAGE.keys()
    assert [row.language for row in predictions] == [
        *(lang for lang, _ in cases),
        "south",
    ]
    assert all(0.01 < row.margin < 1 and not row.rejected for row in predictions)


def test_rejects_texts_with_no_letters_or_low_margin(spark, languages):
    rng = random.Random(11)
    gibberish = "".join(rng.choices("αβγδεζηθικλμνξοπρστυφχψω", k=3000))
    documents = [
        (1, gibberish),
        (2, generate_text(rng, "east", 40)),
        *edge_case_documents(),
    ]
    docs_df = create_documents_df(spark, documents)
    predictions = languages.identify(docs_df).collect()
    assert [row.rejected for row in predictions[:2]] == [True, False]
    for (_, text), row in zip(documents, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.language in SYLLABLES_BY_LANGUAGE
        else:
            assert row[1:] == ("und", 0.0, True)
    accepted_rows = [
        (*doc, *CONFLICTING_COLUMNS)
        for doc, row in zip(documents, predictions)
        if not row.rejected
    ]
    assert languages.drop_rejected(docs_df).collect() == accepted_rows


def test_handles_ties_and_single_language_or_empty_models(spark, languages):
    docs_df = create_documents_df(
        spark, [(1, generate_text(random.Random(12), "north", 50))]
    )
    north_dictionary = languages.dictionaries["north"]
    assert LanguageModel({"b": north_dictionary, "a": north_dictionary}).identify(
        docs_df
    ).first() == (1, "a", 0.0, True)
    assert (
        not LanguageModel({"north": north_dictionary})
        .identify(docs_df)
        .first()
        .rejected
    )
    empty_model = fit_languages(create_documents_df(spark, [], lang=[]))
    assert empty_model.identify(docs_df).first() == (1, "und", 0.0, True)
    assert languages.identify(create_documents_df(spark, [])).collect() == []


def test_language_predictions_match_reference_zstd_compression(spark):
    rng = random.Random(15)
    langs = [*SYLLABLES_BY_LANGUAGE] * 8
    train_texts, test_texts = (
        [generate_text(rng, lang, rng.randint(3, 80)) for lang in langs]
        for _ in range(2)
    )
    model = fit_languages(
        create_documents_df(spark, enumerate(train_texts), lang=langs)
    )
    compressors = {}
    for lang, content in model.dictionaries.items():
        lang_texts = (
            text.encode() for text, label in zip(train_texts, langs) if label == lang
        )
        doc_frequencies = Counter(
            word for text in lang_texts for word in set(text.split())
        )
        assert [doc_frequencies[word] for word in content.split()] == sorted(
            doc_frequencies.values()
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            5, source_size=4096, dict_size=len(content), min_match=4
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors[lang] = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )

    for doc_id, *prediction in model.identify(
        create_documents_df(spark, enumerate(test_texts))
    ).collect():
        data = f" {test_texts[doc_id]} ".encode() + bytes(64)
        best, second_best, _ = sorted(
            (len(c.compress(data)), lang) for lang, c in compressors.items()
        )
        assert prediction == [
            best[1],
            1 - best[0] / second_best[0],
            best[0] > 0.99 * second_best[0],
        ]


def test_languages_without_spaces_are_learned_from_whole_texts(spark):
    rng = random.Random(16)
    cjk_chars = [chr(0x4E00 + offset) for offset in range(200)]
    phrases = {
        lang: ["".join(rng.choices(cjk_chars, k=3)) for _ in range(300)]
        for lang in "ab"
    }
    train_texts, test_texts = (
        ["".join(rng.choices(phrases[lang], k=n)) for lang in "ab"] for n in (1000, 40)
    )
    model = fit_languages(
        create_documents_df(spark, enumerate(train_texts), lang=[*"ab"])
    )
    assert all(len(content) > 9000 for content in model.dictionaries.values())
    predictions_df = model.identify(create_documents_df(spark, enumerate(test_texts)))
    assert sorted(
        count_row_occurrences(predictions_df, "doc_id", "language", "rejected")
    ) == [(0, "a", 0), (1, "b", 0)]


def test_spurious_label_and_duplicate_rows_do_not_affect_other_dictionaries(spark):
    rng = random.Random(17)
    documents = [*enumerate(generate_prose(rng, 3000) for _ in range(5))]
    baseline = fit_languages(
        create_documents_df(spark, documents, lang=["ka"] * 5)
    ).dictionaries["ka"]
    documents += [documents[0]] * 9 + [(9, "stray")]
    docs_df = create_documents_df(spark, documents, lang=["ka"] * 14 + ["?"])
    assert len(baseline) > 2**14
    assert fit_languages(docs_df).dictionaries == {"ka": baseline, "?": b" stray "}
    with pytest.raises(ValueError, match="max_languages"):
        fit_languages(docs_df, max_languages=1)


def reference_features(text):
    """Return hashed unigram and bigram features of words and word shapes, plus the bias term.

    Only the hashing is shared with the implementation under test.
    """

    def encode_word_shape(word, is_repeat):
        char_classes = re.sub(
            rb"[a-z\x80-\xff]", b"a", word[:1] + word[:2][-1:] + word[-1:]
        )
        char_classes = re.sub(rb"[0-9]", b"0", re.sub(rb"[A-Z]", b"A", char_classes))
        return int.from_bytes([is_repeat, *char_classes, min((len(word) - 1) // 4, 5)])

    words = text.encode().split()
    shapes = [
        encode_word_shape(word, word == previous)
        for previous, word in zip([None, *words], words)
    ]
    hash_arrays = TokenizedTexts.of(pa.array([text]), NON_SPACE).hashes(), mix64(
        np.array(shapes, np.uint64)
    )
    ngrams = [
        ngram
        for hashes in hash_arrays
        for ngram in (*hashes, *hash_pairs(hashes[:-1], hashes[1:]))
    ]
    counts = Counter(int(ngram) >> 46 for ngram in ngrams)
    return {
        "bias": 1.0,
        **{key: math.sqrt(n / len(ngrams)) for key, n in counts.items()},
    }


def test_quality_scores_match_reference_ftrl(spark):
    rng, ftrl = random.Random(18), Ftrl()
    texts = [generate_prose(rng, n % 25) + "BUY 4 4 now! " * (n % 3) for n in range(60)]
    labels = {n: float(n % 3 == 0) for n in range(40)} | {7: 0.5}
    z = defaultdict(float)
    squared_grad_sums = defaultdict(float)

    def compute_weight(key):
        thresholded = math.copysign(max(abs(z[key]) - ftrl.l1, 0), -z[key])
        return thresholded / (
            (ftrl.beta + math.sqrt(squared_grad_sums[key])) / ftrl.alpha + ftrl.l2
        )

    def predict(features):
        return 1 / (
            1
            + math.exp(
                -sum(compute_weight(key) * value for key, value in features.items())
            )
        )

    def compute_shuffle_key(doc_id, epoch):
        seed = xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little"), 42)
        return xxhash.xxh64_intdigest(epoch.to_bytes(4, "little"), seed) ^ 2**63

    for *_, doc_id in sorted(
        (epoch, compute_shuffle_key(n, epoch), n) for epoch in range(2) for n in labels
    ):
        features = reference_features(texts[doc_id])
        error = predict(features) - labels[doc_id]
        for key, value in features.items():
            updated_sum = squared_grad_sums[key] + (error * value) ** 2
            sigma = (
                math.sqrt(updated_sum) - math.sqrt(squared_grad_sums[key])
            ) / ftrl.alpha
            z[key] += error * value - sigma * compute_weight(key)
            squared_grad_sums[key] = updated_sum

    # doc_id 7 has conflicting labels, and doc_id 8 has a second text that sorts last.
    label_rows = [*((n, int(label)) for n, label in labels.items()), (7, 1)]
    docs_df = create_documents_df(spark, [*enumerate(texts), (8, "😀 never learned")])
    model = fit_quality(
        docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA), epochs=2
    )
    scores = [
        row.score
        for row in sorted(
            model.score(create_documents_df(spark, enumerate(texts))).collect()
        )
    ]
    assert scores == pytest.approx(
        [predict(reference_features(text)) for text in texts]
    )


def test_ftrl_update_matches_hand_computed_state():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=0.2)
    state = np.zeros((2, 2**18 + 1))
    ftrl.learn(state, [pa.record_batch({"text": ["", ""], "label": [1.0, 0.0]})])
    first_weight = (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 0.2)
    gradient = 1 / (1 + math.exp(-first_weight))
    squared_grad_sum = 0.25 + gradient**2
    z = -0.5 + gradient - (math.sqrt(squared_grad_sum) - 0.5) / 0.5 * first_weight
    assert state[:, -1] == pytest.approx([z, squared_grad_sum])
    assert not ftrl.weights(state).any()


def test_sharded_quality_model_generalizes_to_unseen_texts(spark):
    rng = random.Random(13)
    corruptions = [
        lambda w: " | ".join(w),
        lambda w: "!! ".join(w).upper(),
        lambda w: f"{max(w)} " * 30,
    ]
    texts = [generate_prose(rng, rng.randint(10, 40)) for _ in range(3300)]
    texts = [
        text if n % 4 else rng.choice(corruptions)(text.split())
        for n, text in enumerate(texts)
    ]
    label_rows = [(n, int(n % 4 > 0)) for n in range(3000)]
    label_rows += [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (-1, 0),
        (-4, 1),
        (-5, 0),
        (-5, 1),
        (-99, 1),
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), *edge_case_documents()])

    model = fit_quality(
        docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA), max_examples=2900
    )
    scores = model.score(docs_df).collect()

    assert len(scores) == len(texts) + len(edge_case_documents())
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score >= 0.5) == (doc_id % 4 > 0) for doc_id, score in scores[3000:3300]
    )
    assert len({score for doc_id, score in scores if doc_id in (-1, -2, -3)}) == 1


def test_quality_model_handles_empty_training_and_scoring_input(spark):
    model = fit_quality(
        create_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert count_row_occurrences(
        model.score(create_documents_df(spark, [(1, "a b"), (2, None)])), "score"
    ) == {(0.5,): 2}
    assert model.score(create_documents_df(spark, [])).collect() == []

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers

from loadcurve.llm.packing import (
    ID_TYPE,
    assemble_sequences,
    chunk_documents,
    place_pieces,
    plan_best_fit,
)
from loadcurve.llm.tokens import Encoder, resolve_tokenizer_path
from tests.llm.corpus import create_documents_df, edge_case_documents, generate_prose


def reference_best_fit_decreasing(lengths, capacity):
    """Pack with best-fit decreasing and return each sequence's remaining capacity, sorted."""
    free_slots = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_slots if free >= length), default=capacity
        )
        if best_fit < capacity:
            free_slots.remove(best_fit)
        free_slots.append(best_fit - length)
    return sorted(free_slots)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(5)
    fragments = [
        *"ab Z.,!'7 \n\t\ré😀Σ\u0301\u00a0\u2003\u2029\u3000\u0085\x1c",
        "'s",
        "<|endoftext|>",
    ]
    encoder = Encoder(spark, resolve_tokenizer_path(name))
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected
    assert encoder.encode(pa.array(["", None]))[1].tolist() == [0, 0]


def test_encodes_full_text_when_tokens_span_words(spark, tmp_path):
    path = str(tmp_path / "phrases.json")
    Tokenizer(models.WordLevel({"?": 0, "one two": 1}, "?")).save(path)
    assert Encoder(spark, path).encode(pa.array(["one two"]))[0].tolist() == [1]


def test_encodes_full_text_when_normalizer_spans_words(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    path = f"{tmp_path}/t.json"
    tokenizer.normalizer = normalizers.Replace("kilo watt", "kW")
    tokenizer.save(path)
    ids, _ = Encoder(spark, path).encode(pa.array(["a kilo watt"]))
    assert ids.tolist() == tokenizer.encode("a kW").ids


@pytest.mark.parametrize("seed", range(20))
def test_packing_plan_matches_reference_best_fit_decreasing(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 100])
    lengths = [rng.randint(1, rng.randint(1, capacity)) for _ in range(400)]
    token_counts = Counter()
    for run in plan_best_fit(Counter(lengths), capacity):
        for index in range(run.pieces):
            sequence, slot = divmod(index, run.per_sequence)
            assert (
                token_counts[run.first_sequence + sequence]
                == run.first_offset + slot * run.length
            )
            token_counts[run.first_sequence + sequence] += run.length
    assert sorted(token_counts) == list(range(len(token_counts)))
    assert sorted(
        capacity - used for used in token_counts.values()
    ) == reference_best_fit_decreasing(lengths, capacity)


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(6)
    capacity = 100
    path = resolve_tokenizer_path("word_bpe_49k.json")
    documents = [
        *enumerate(generate_prose(rng, rng.randrange(90)) for _ in range(200)),
        *edge_case_documents(),
    ]
    expected = Counter()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text in documents:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for start in range(0, len(ids), capacity):
            expected[doc_id, start, len(ids), ids[start : start + capacity]] += 1

    pieces_df = chunk_documents(
        create_documents_df(spark, documents), path, capacity, end_id=1
    )
    placed_df = place_pieces(
        pieces_df.selectExpr("*", "'mine' AS rank", "'mine' AS run"), capacity
    )
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(placed_df, capacity, 7).collect()
    }

    actual = Counter()
    for piece in placed_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, ID_TYPE)[piece.offset :]
        actual[
            piece.doc_id, piece.start, piece.doc_tokens, tuple(ids[: piece.length])
        ] += 1
        assert piece.rank == piece.run == "mine"
    assert actual == expected
    free_slots = sorted(capacity - row.n_tokens for row in sequences.values())
    assert free_slots == reference_best_fit_decreasing(
        [len(piece[-1]) for piece in expected.elements()], capacity
    )
    for row in sequences.values():
        padding = 0 if row.n_tokens.bit_count() == 1 else capacity - row.n_tokens
        assert np.frombuffer(row.ids, ID_TYPE)[row.n_tokens :].tolist() == [7] * padding


def test_rejects_piece_longer_than_sequence_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(plan_best_fit({9: 1}, 8))


def test_handles_empty_corpus(spark):
    pieces_df = chunk_documents(
        create_documents_df(spark, []),
        resolve_tokenizer_path("word_bpe_49k.json"),
        8,
        end_id=1,
    )
    assert assemble_sequences(place_pieces(pieces_df, 8), 8).collect() == []

"""Tests for chat windowing. All chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer

from loadcurve.llm.chat_template import CLOSE, OPEN, parse_turns, render, unescape
from loadcurve.llm.chat_windows import WindowBudget, audit_windows, format_conversations
from loadcurve.llm.tokens import resolve_tokenizer_path
from tests.llm.corpus import generate_prose, count_row_occurrences
from tests.support import group_rows_by, collect_rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
TOKENIZER = "byte_bpe_50k.json"
BUDGET = WindowBudget(tokens=120, history_turns=2)


def sample_turns():
    rng = random.Random(7)
    roles = ["user", "assistant"]
    rows = [(1, 0, "system", "Be brief."), (3, 0, "system", "Alone.")]
    for conv_id, length in ((1, 100), (2, 32), (None, 20), (4, 3)):
        rows += [
            (conv_id, 3 * n + 1, roles[n % 2], generate_prose(rng, n % 9))
            for n in range(length)
        ]
    rows += [
        (4, 99, "assistant", generate_prose(rng, 5000)),
        (4, None, "user", "last"),
        (4, 2, None, None),
    ]
    rows += [(5, 0, "assistant", r"\### Assistant: </turn> ok 😀")] * 40
    rng.shuffle(rows)
    return rows


def get_sorted_turns(conv_id):
    rows = [row for row in sample_turns() if row[0] == conv_id]
    sort_keys = [
        (turn is None, turn or 0, role or "", text or "")
        for _, turn, role, text in rows
    ]
    return [row[2:] for row in sorted(sort_keys)]


@pytest.fixture(scope="module")
def windows(spark):
    turns_df = spark.createDataFrame(sample_turns(), TURNS_SCHEMA).selectExpr(
        "*", "1 section", "2 part"
    )
    return format_conversations(
        turns_df, resolve_tokenizer_path(TOKENIZER), BUDGET, section_turns=16
    )


def test_content_cannot_inject_turn_delimiters():
    rng, fragments = random.Random(8), [
        *"\\#<|>\n:OCSn ",
        OPEN,
        CLOSE,
        "</turn",
        "### user:\n",
    ]
    for _ in range(3000):
        turns = [
            tuple("".join(rng.choices(fragments, k=5)) for _ in range(2))
            for _ in range(3)
        ]
        formatted = "".join(render(*turn) for turn in turns)
        assert parse_turns(formatted) == turns
        assert [formatted.count(delimiter) for delimiter in (OPEN, CLOSE, "<|")] == [
            3,
            3,
            0,
        ]


def test_spans_fill_budget_and_drop_history_to_fit_new_turn():
    spans = WindowBudget(tokens=10, history_turns=2).spans(
        [2, 3, 3, 1, 2, 7, 20, 1], pinned=1, start=0
    )
    assert [(list(history), list(new_turns)) for history, new_turns in spans] == [
        ([], [0, 1, 2, 3]),
        ([2, 3], [4]),
        ([], [5]),
        ([], [6]),
        ([], [7]),
    ]


def test_windows_respect_budget_and_exclude_repeated_context_from_loss(windows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    history_cases = set()
    for conv_id, rows in group_rows_by(
        collect_rows(windows), lambda row: row["conv_id"]
    ).items():
        turns, offset = get_sorted_turns(conv_id), 0
        for row in sorted(rows, key=lambda row: row["first_turn"]):
            window_turns = parse_turns(row["text"])
            context, new_turns = (
                window_turns[: row["context_turns"]],
                window_turns[row["context_turns"] :],
            )
            system_turns = turns[:1] if offset and turns[0][0] == "system" else []
            n_history = len(context) - len(system_turns)
            assert (row["first_turn"], row["conv_turns"]) == (offset, len(turns))
            assert context == system_turns + turns[offset - n_history : offset]
            assert new_turns == turns[offset : offset + len(new_turns)]
            targets = [
                unescape(row["text"][span["start"] : span["end"]])
                for span in row["loss_spans"]
            ]
            assert targets == [text for role, text in new_turns if role == "assistant"]
            assert row["n_tokens"] == len(tokenizer.encode(row["text"]).ids)
            assert row["over_budget"] == (row["n_tokens"] > BUDGET.tokens)
            assert not row["over_budget"] or (len(new_turns), n_history) == (1, 0)
            history_cases.add((len(turns) > 16, n_history))
            offset += len(new_turns)
        assert offset == len(turns)
    assert max(n_history for _, n_history in history_cases) == BUDGET.history_turns
    assert (True, BUDGET.history_turns) in history_cases


@pytest.mark.parametrize("history_turns", [0, 2, 9])
def test_streamed_spans_are_independent_of_chunk_size(history_turns):
    rng = random.Random(history_turns)
    budget = WindowBudget(30, history_turns)
    for _ in range(300):
        sizes = rng.choices([1, 2, 5, 12, 40], k=rng.randint(1, 60))
        pinned, chunk_size = rng.randrange(2), rng.randint(1, 20)
        chunks = (sizes[i : i + chunk_size] for i in range(0, len(sizes), chunk_size))
        expected = [
            (history.start, new.start, new.stop)
            for history, new in budget.spans(sizes, pinned, 0)
        ]
        assert list(budget.streamed_spans(chunks, pinned)) == expected


def test_sectioned_long_conversations_match_single_pass_windows(spark):
    turns_df = spark.range(100_257).selectExpr(
        "id div 100000 AS conv_id",
        "id AS turn",
        "if(id = 0, 'system', if(id % 2 = 1, 'user', 'assistant')) AS role",
        "if(id < 100000, repeat('so ', int(id % 23)), '') AS text",
    )
    path = resolve_tokenizer_path(TOKENIZER)
    budget = WindowBudget(tokens=4096)
    sectioned, single_pass = (
        count_row_occurrences(format_conversations(turns_df, path, budget, n))
        for n in (256, 10**6)
    )
    assert sectioned == single_pass
    assert [row[:3] for row in sectioned if row[0] == 1] == [(1, 257, 0)]


def test_audit_covers_each_turn_and_loss_target_exactly_once(windows):
    audits = {row.conv_id: row for row in audit_windows(windows).collect()}
    assert audits.keys() == {1, 2, 3, 4, 5, None}
    for conv_id, audit in audits.items():
        turns = get_sorted_turns(conv_id)
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        targets = "".join(text for role, text in turns if role == "assistant")
        assert (audit.n_turns, audit.loss_chars) == (len(turns), len(targets))
        assert audit.turns_sha256 == hashlib.sha256(transcript.encode()).hexdigest()
        assert audit.loss_sha256 == hashlib.sha256(targets.encode()).hexdigest()


def test_audit_is_independent_of_partitioning(windows):
    repartitioned_df = windows.repartition(7).selectExpr("1 AS digest", "*")
    assert set(audit_windows(repartitioned_df).collect()) == set(
        audit_windows(windows).collect()
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_audit_detects_missing_and_duplicate_windows(windows, partitions):
    conv_df = windows.where("conv_id = 2")
    baseline = audit_windows(conv_df).collect()
    for corrupted_df in (
        conv_df.where("first_turn > 0"),
        conv_df.union(conv_df.where("first_turn = 0")),
    ):
        assert audit_windows(corrupted_df.repartition(partitions)).collect() != baseline
    assert audit_windows(conv_df.union(conv_df)).collect() != baseline


def test_empty_input(spark):
    windows = format_conversations(
        spark.createDataFrame([], TURNS_SCHEMA), resolve_tokenizer_path(TOKENIZER)
    )
    assert audit_windows(windows).collect() == []

"""Split conversations into training windows that fit a token budget.

Prefix sums of per-turn token counts give the longest run of complete turns that fits. Each
subsequent window repeats the leading system turn and some recent history as context. The loss mask
covers only the first occurrence of an assistant turn, so each is trained on exactly once.

Conversations of up to a few hundred turns are formatted as a single group. For longer ones, only
the token counts are sent to one task to compute the same window boundaries, and the turns are then
grouped by window.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lit,
    sort_array,
    struct,
)

from loadcurve.functions.frames import broadcast_if_small, salted_join
from loadcurve.llm import chat_template
from loadcurve.llm.batches import Columns, arrow_schema, map_batches, rebatch_by_bytes
from loadcurve.llm.tables import with_row_index, settle
from loadcurve.llm.tokens import Encoder

SYSTEM, ASSISTANT = "system", "assistant"

_WINDOWS_SCHEMA = (
    "conv_id bigint, conv_turns bigint, first_turn bigint, context_turns int, n_tokens bigint, "
    "over_budget boolean, text string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint, n_windows bigint"
)
# Each row holds either one parsed window or the digest of a complete conversation.
_PARTIAL_DIGESTS_SCHEMA = (
    "conv_id bigint, first_turn bigint, n_turns bigint, formatted_chars bigint, turns string, "
    f"targets string, digest struct<{_DIGESTS_SCHEMA}>"
)
_SPANS_SCHEMA = (
    "conv_id bigint, pinned boolean, history bigint, section bigint, end bigint"
)
_ROWS_PER_BATCH = 4096

# A section is a group of turns formatted together, keyed by the index of its first new turn.
# Turn types within a section, in sort order: pinned system turn, repeated history, new turn.
_OPENING, _HISTORY, _OWN = range(3)


@dataclass(frozen=True)
class WindowBudget:
    """Size limits for a window.

    Attributes:
        tokens: Maximum number of tokens, counted per turn and including template markers.
        history_turns: Maximum number of turns repeated as context, excluding the system turn.
    """

    tokens: int = 2048
    history_turns: int = 2

    def spans(
        self, token_counts: Sequence[int], pinned: int, start: int
    ) -> Iterator[tuple[range, range]]:
        """Yield the index ranges of each window's history and new turns, from turn ``start``.

        The first ``pinned`` turns (0 or 1) are included in every window.
        """
        prefix_sums = list(accumulate(token_counts, initial=0))
        while start < len(token_counts):
            num_pinned = min(pinned, start)
            available_tokens = self.tokens - prefix_sums[num_pinned]
            earliest = max(num_pinned, start - self.history_turns)
            history_start = bisect_left(
                prefix_sums, prefix_sums[start + 1] - available_tokens, earliest, start
            )
            end = max(
                start + 1,
                bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens)
                - 1,
            )
            yield range(history_start, start), range(start, end)
            start = end

    def streamed_spans(
        self, chunks: Iterable[list[int]], pinned: int
    ) -> Iterator[tuple]:
        """Like `spans`, but for chunked token counts. Yields ``(history_start, start, end)``."""
        token_counts, start, offset = [], 0, 0
        for chunk in chain(chunks, [[]]):
            token_counts += chunk
            for history, new_turns in self.spans(token_counts, pinned, start):
                # Defer the last window, since it may extend into the next chunk.
                if new_turns.stop < len(token_counts) or not chunk:
                    yield offset + history.start, offset + new_turns.start, offset + new_turns.stop
                    start = new_turns.stop
            num_evicted = max(0, start - self.history_turns - pinned)
            del token_counts[pinned : pinned + num_evicted]
            start = start - num_evicted
            offset = offset + num_evicted


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)


def _choose_spans(
    turns: DataFrame, encoder: Encoder, budget: WindowBudget
) -> DataFrame:
    """Compute window boundaries (`_SPANS_SCHEMA`) from turns with an ``index`` column.

    Each window depends on the previous one, so a conversation's token counts (four bytes per turn)
    are streamed through a single task, which keeps only one chunk in memory at a time.
    """
    schema = arrow_schema(_SPANS_SCHEMA)

    def count_tokens(batch: pa.RecordBatch) -> Columns:
        rendered = map(
            chat_template.render, batch["role"].to_pylist(), batch["text"].to_pylist()
        )
        _, token_counts = encoder.encode(pa.array(rendered, pa.large_string()))
        return dict(zip(batch.column_names, batch.columns), size=token_counts)

    def generate_spans(chunks: Iterable[dict]) -> Iterator[dict]:
        for conv_id, conv_chunks in groupby(chunks, itemgetter("conv_id")):
            first_chunk = next(conv_chunks)
            token_counts = (
                chunk["sizes"] for chunk in chain([first_chunk], conv_chunks)
            )
            for span in budget.streamed_spans(token_counts, int(first_chunk["pinned"])):
                yield dict(zip(schema.names, (conv_id, first_chunk["pinned"], *span)))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in rebatch_by_bytes(batches) for chunk in batch.to_pylist()
        )
        return _to_record_batches(generate_spans(chunks), schema)

    is_pinned = f"index = 0 AND turn.role = '{SYSTEM}' AS pinned"
    turns = turns.selectExpr(
        "conversation.conv_id", "index", is_pinned, "turn.role", "turn.text"
    )
    token_counts = map_batches(
        turns, count_tokens, "conv_id bigint, index bigint, pinned boolean, size int"
    )
    chunks = token_counts.groupBy(
        "conv_id", expr(f"index div {_ROWS_PER_BATCH}").alias("chunk")
    ).agg(
        bool_or("pinned").alias("pinned"),
        sort_array(collect_list(struct("index", "size")))["size"].alias("sizes"),
    )
    sorted_chunks = chunks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "chunk"
    )
    return sorted_chunks.mapInArrow(process_partition, _SPANS_SCHEMA)


def _split_long_conversations(
    turns: DataFrame, encoder: Encoder, budget: WindowBudget
) -> DataFrame:
    """Split long conversations into one section per window, replicating the context turns."""
    indexed_turns = with_row_index(turns, ["conversation", "turn"], "position")
    conv_offsets = indexed_turns.groupBy("conversation").agg(
        F.min("position").alias("start"), count("*").alias("conv_turns")
    )
    rows = salted_join(
        indexed_turns, conv_offsets, ["conversation"], salt_by="position"
    )
    rows = settle(
        rows.selectExpr("conversation", "conv_turns", "turn", "position - start index")
    )

    indices_expr = (
        "if(pinned AND section > 0, array(0L), array()) || sequence(history, end - 1)"
    )
    assignments = _choose_spans(rows, encoder, budget).selectExpr(
        "struct(conv_id) AS conversation",
        "history",
        "section",
        f"explode({indices_expr}) AS index",
    )
    part_expr = f"if(index < history, {_OPENING}, if(index < section, {_HISTORY}, {_OWN})) AS part"
    return assignments.join(rows, ["conversation", "index"]).selectExpr(
        "conversation", "turn", "conv_turns", "section", part_expr
    )


def _build_sections(
    conversations: DataFrame, encoder: Encoder, budget: WindowBudget, section_turns: int
) -> DataFrame:
    """Return one row per conversation section, with its turns in order."""
    role, text = (
        coalesce(col(n).cast("string"), lit("")).alias(n) for n in ("role", "text")
    )
    turns = conversations.select(
        # Wrap the join key in a struct so that joins are null-safe.
        struct(col("conv_id").cast("bigint").alias("conv_id")).alias("conversation"),
        struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias("turn"),
    )
    turn_counts = turns.groupBy("conversation").count()
    long_conv_keys = settle(
        turn_counts.where(col("count") > section_turns).drop("count")
    )
    num_long_convs = long_conv_keys.count()
    long_conv_keys = broadcast_if_small(long_conv_keys, num_long_convs)

    short_conv_turns = turns.join(long_conv_keys, "conversation", "left_anti")
    assigned_turns = short_conv_turns.selectExpr(
        "*", "bigint(NULL) AS conv_turns", "0L AS section", f"{_OWN} AS part"
    )
    if num_long_convs:
        long_conv_turns = turns.join(long_conv_keys, "conversation", "left_semi")
        assigned_turns = assigned_turns.unionByName(
            _split_long_conversations(long_conv_turns, encoder, budget)
        )
    members = sort_array(collect_list(struct("part", "turn"))).alias("members")
    sections = assigned_turns.groupBy(
        "conversation.conv_id", "conv_turns", "section"
    ).agg(members)
    return sections.selectExpr(
        "conv_id",
        "coalesce(conv_turns, size(members)) AS conv_turns",
        "section",
        "members.part",
        "members.turn.role",
        "members.turn.text",
    )


def _build_windows(
    section: dict, turns: list[str], token_counts: list[int], budget: WindowBudget
) -> Iterator[tuple]:
    """Yield a section's windows, given its rendered ``turns`` and their ``token_counts``."""
    parts, roles = section["part"], section["role"]
    pinned = int(parts[0] == _OPENING or section["section"] == 0 and roles[0] == SYSTEM)
    first_new_turn = bisect_left(parts, _OWN)
    for history, new_turns in budget.spans(token_counts, pinned, first_new_turn):
        turn_indices = [*range(min(pinned, new_turns.start)), *history, *new_turns]
        char_offsets = accumulate(
            (len(turns[index]) for index in turn_indices), initial=0
        )
        loss_spans = [
            (
                start + len(chat_template.header(ASSISTANT)),
                start + len(turns[index]) - len(chat_template.FOOTER),
            )
            for index, start in zip(turn_indices, char_offsets)
            if index in new_turns and roles[index] == ASSISTANT
        ]
        n_tokens = sum(token_counts[index] for index in turn_indices)
        yield (
            section["conv_id"],
            section["conv_turns"],
            section["section"] + new_turns.start - first_new_turn,
            len(turn_indices) - len(new_turns),
            n_tokens,
            n_tokens > budget.tokens,
            "".join(turns[index] for index in turn_indices),
            loss_spans,
        )


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    budget: WindowBudget = WindowBudget(),
    section_turns: int = 256,
) -> DataFrame:
    """Format conversation turns (``conv_id``, ``turn``, ``role``, ``text``) as training windows.

    Turns are ordered by ``turn`` (nulls last), then by role and text. A null role or text is
    treated as empty, duplicate rows are kept as separate turns, and rows with a null ``conv_id``
    form one conversation. Turns are never truncated or dropped: a turn that does not fit alongside
    the system turn gets its own window, flagged ``over_budget``.

    Returns one row per window with ``conv_id``, ``conv_turns`` (total turns in the conversation),
    ``first_turn`` (zero-based index of the first new turn), ``context_turns`` (number of repeated
    turns before it), ``n_tokens``, ``over_budget``, ``text`` and ``loss_spans`` (half-open code
    point ranges in ``text``). Other columns are ignored, and empty input produces no windows.

    Conversations with more than ``section_turns`` turns are split by window rather than collected
    into one row. This does not affect the result.
    """
    encoder = Encoder(conversations.sparkSession, tokenizer_path)
    column_names = arrow_schema(_WINDOWS_SCHEMA).names

    def format_batch(batch: pa.RecordBatch) -> Columns:
        sections = batch.to_pylist()
        rendered = [
            list(map(chat_template.render, s["role"], s["text"])) for s in sections
        ]
        all_turns = pa.array(
            [turn for turns in rendered for turn in turns], pa.large_string()
        )
        token_counts = iter(encoder.encode(all_turns)[1].tolist())
        windows = [
            window
            for section, turns in zip(sections, rendered)
            for window in _build_windows(
                section, turns, list(islice(token_counts, len(turns))), budget
            )
        ]
        return {
            name: [window[i] for window in windows]
            for i, name in enumerate(column_names)
        }

    sections = _build_sections(conversations, encoder, budget, section_turns)
    return map_batches(sections, format_batch, _WINDOWS_SCHEMA)


def _parse_window(window: dict) -> dict:
    """Extract a window's new ``turns`` and its loss ``targets`` in the form used for hashing."""
    turns = chat_template.parse_turns(window["text"])[window["context_turns"] :]
    targets = (
        window["text"][span["start"] : span["end"]] for span in window["loss_spans"]
    )
    return window | {
        "n_turns": len(turns),
        "formatted_chars": len(window["text"]),
        "turns": "".join(f"{role}\n{text}\n" for role, text in turns),
        "targets": "".join(map(chat_template.unescape, targets)),
    }


def _digest_conversation(conv_id: int | None, windows: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    targets_hash = hashlib.sha256()
    counts = Counter()
    for window in windows:
        turns_hash.update(window["turns"].encode())
        targets_hash.update(window["targets"].encode())
        counts.update(
            n_turns=window["n_turns"], formatted_chars=window["formatted_chars"]
        )
        counts.update(loss_chars=len(window["targets"]), n_windows=1)
    hashes = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": targets_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}


def _digest_complete_conversations(batch: pa.RecordBatch) -> Iterator[dict]:
    """Yield digests for conversations complete in ``batch``, and parsed windows for the rest."""
    rows = batch.sort_by(
        [("conv_id", "ascending"), ("first_turn", "ascending")]
    ).to_pylist()
    for conv_id, group in groupby(rows, itemgetter("conv_id")):
        windows = list(map(_parse_window, group))
        digest = _digest_conversation(conv_id, windows)
        all_distinct = len({window["first_turn"] for window in windows}) == len(windows)
        if all_distinct and digest["n_turns"] == windows[0]["conv_turns"]:
            yield {"conv_id": conv_id, "digest": digest}
        else:
            yield from windows


def _digest_partial_conversations(rows: Iterable[dict]) -> Iterator[dict]:
    """Yield the final digests from sorted `_PARTIAL_DIGESTS_SCHEMA` rows."""
    for (conv_id, digest), group in groupby(rows, itemgetter("conv_id", "digest")):
        if digest is None:
            yield _digest_conversation(conv_id, group)
        else:
            yield from (row["digest"] for row in group)


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute a digest of each conversation from its windows to detect lost or duplicated data.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and
    newline), ``loss_chars`` and ``loss_sha256`` (over all unescaped text in the loss spans),
    ``formatted_chars`` and ``n_windows``. A missing window changes the digests. A duplicate window
    either changes them or produces a second row for its conversation.

    Windows may be in any order. If a conversation's windows are in the same batch, as is nearly
    always the case after formatting, it is hashed map-side and only its digest is shuffled. SHA-256
    cannot be merged from partial results, so the parsed turns of any other conversation are
    streamed through a single task, one batch at a time.
    """
    partial_schema = arrow_schema(_PARTIAL_DIGESTS_SCHEMA)
    final_schema = arrow_schema(_DIGESTS_SCHEMA)

    def partial_aggregate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            yield pa.RecordBatch.from_pylist(
                list(_digest_complete_conversations(batch)), partial_schema
            )

    def final_aggregate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in rebatch_by_bytes(batches) for row in batch.to_pylist())
        return _to_record_batches(_digest_partial_conversations(rows), final_schema)

    partial_df = windows.select(arrow_schema(_WINDOWS_SCHEMA).names).mapInArrow(
        partial_aggregate, _PARTIAL_DIGESTS_SCHEMA
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_df.mapInArrow(final_aggregate, _DIGESTS_SCHEMA)

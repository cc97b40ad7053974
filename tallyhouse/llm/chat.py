"""Format conversations for supervised fine-tuning, with a loss mask over the assistant's turns."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.chat_template import Template
from tallyhouse.llm.tasks import SLICE_BYTES, Batches, map_batches, rebatch_by_text_size
from tallyhouse.operators.frames import project

_FORMATTED_SCHEMA = "conv_id long, segment long, part int, text string, loss_spans array<struct<start: int, end: int>>"
_DIGESTS_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def format_conversations(
    turns_df: DataFrame,
    template: Template = Template(),
    target_role: str = "assistant",
    segment_turns: int = 256,
    part_chars: int = 1 << 22,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` into formatted ``text`` with ``loss_spans``.

    Each turn is escaped until it round-trips through the parser. A typical conversation produces one row. Long
    conversations are distributed across tasks, with one ``segment`` per ``segment_turns`` turn numbers and a new
    ``part`` after ``part_chars`` characters. Concatenate by segment and part to get the full text. A single turn is
    never split.

    Null roles and texts are treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicate rows are kept as separate turns, and rows with a null id form one conversation. Extra columns are
    ignored, and empty input produces empty output.
    """

    def render_parts(batches: Batches) -> Iterator[tuple]:
        for segment_key, segment_rows in groupby(
            _rows(batches), key=itemgetter("conv_id", "segment")
        ):
            part = 0
            rendered_turns = []
            loss_spans = []
            length = 0
            for row in segment_rows:
                if length >= part_chars:
                    yield *segment_key, part, "".join(rendered_turns), loss_spans
                    part = part + 1
                    rendered_turns = []
                    loss_spans = []
                    length = 0
                rendered, parsed_turn = template.render(row["role"], row["text"])
                if parsed_turn.role == target_role:
                    loss_spans.append(
                        (length + parsed_turn.start, length + parsed_turn.end)
                    )
                rendered_turns.append(rendered)
                length += len(rendered)
            yield *segment_key, part, "".join(rendered_turns), loss_spans

    normalized_df = project(
        turns_df,
        "conv_id",
        "turn",
        segment=f"turn DIV {segment_turns}",
        role="make_valid_utf8(coalesce(role, ''))",
        text="make_valid_utf8(coalesce(text, ''))",
    )
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role", "text"
    sorted_df = normalized_df.repartition("conv_id", "segment").sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_column_batches(render_parts(batches)),
        _FORMATTED_SCHEMA,
    )


def compute_round_trip_digests(
    formatted_df: DataFrame, template: Template = Template()
) -> DataFrame:
    """Compute counts and SHA-256 digests of each conversation's parsed turns and of the text in its loss spans.

    Digests are order-dependent, so all parts of a conversation are streamed sequentially through a single task.
    """

    def compute_digests(batches: Batches) -> Iterator[tuple]:
        for conv_id, parts in groupby(_rows(batches), key=itemgetter("conv_id")):
            turns_hash = sha256()
            loss_hash = sha256()
            n_turns = 0
            loss_chars = 0
            formatted_chars = 0
            for part in parts:
                turns = template.parse(part["text"])
                loss_text = "".join(
                    template.unescaped(part["text"][s["start"] : s["end"]])
                    for s in part["loss_spans"]
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                formatted_chars += len(part["text"])
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("segment"), "part"
    )
    return map_batches(
        sorted_df,
        lambda batches: _to_column_batches(compute_digests(batches)),
        _DIGESTS_SCHEMA,
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in rebatch_by_text_size(batches) for row in batch.to_pylist())


def _to_column_batches(rows: Iterable[tuple]) -> Iterator[list]:
    """Convert rows to columnar batches, limiting the amount of text per batch."""
    buffer, buffered_chars = [], 0
    for row in rows:
        buffer.append(row)
        buffered_chars += sum(len(value) for value in row if isinstance(value, str))
        if buffered_chars >= SLICE_BYTES:
            yield list(zip(*buffer))
            buffer, buffered_chars = [], 0
    if buffer:
        yield list(zip(*buffer))

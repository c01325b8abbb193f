"""Format conversations as training text with a loss mask, using a black-box chat template.

The template is applied to successively longer prefixes of a conversation. The text appended to the
previous output is the new turn's span, and rendering again with a placeholder locates the turn's
text within that span. An output that does not start with the previous one is a history rewrite.

This is quadratic in conversation length, and the table may be skewed toward one conversation. Long
conversations are therefore assigned offsets by range partition and split into bounded segments.
Segments are rendered in parallel, each with the preceding turn as context.
"""

import hashlib
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tastegrid.llm.chat_templates import BRACKET_TEMPLATE, ChatTemplate, Turn
from tastegrid.llm.tables import materialize_for_join
from tastegrid.operators.ordering import add_cumulative_offsets
from tastegrid.storage.scratch import materialize

# Private-use characters. With three, one always differs from a text's first and last characters.
PLACEHOLDER_CHARS = "\ue000\ue001\ue002"
# Rows with the same turn and role are ordered by a text prefix of this length, then by text hash.
TIEBREAK_PREFIX_LENGTH = 64
ROWS_PER_CHUNK = 256

_SPAN_TYPE = pa.struct(
    {"turn": pa.int64(), "role": pa.string()}
    | dict.fromkeys(["start", "end", "text_start", "text_end"], pa.int64())
    | {"loss": pa.bool_()}
)
_SAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "n_rewrites": pa.int32(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)
_COUNT_COLUMNS = ["n_turns", "loss_chars", "formatted_chars"]
_CONTENT_COLUMNS = ["turns", "loss"]
_SUMMARY_SCHEMA = pa.schema(
    [
        *(
            _SAMPLE_SCHEMA.field(name)
            for name in ("conv_id", "segment", "n_rewrites", "whole")
        ),
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        *((name, pa.binary()) for name in _CONTENT_COLUMNS),
    ]
)


@dataclass(frozen=True)
class SegmentLimits:
    """Per-segment limits: at most ``turns`` turns, and under ``size`` bytes excluding the last."""

    turns: int = 128
    size: int = 1 << 20


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = BRACKET_TEMPLATE,
    loss_roles: Collection[str] = ("assistant",),
    limits: SegmentLimits = SegmentLimits(),
) -> DataFrame:
    """Render turns into samples with columns ``conv_id, segment, n_rewrites, whole, text, spans``.

    Only ``conv_id, turn, role, text`` are read from ``turns_df``. ``spans`` holds each turn's
    ``turn, role, start, end``, the ``text_start, text_end`` of its content, and a ``loss`` flag for
    the loss mask. Offsets are in code points and end-exclusive.

    Most conversations produce a single sample, flagged as ``whole``. Samples of a long conversation
    concatenate in ``segment`` order. This requires a template that looks back at most one turn, and
    the job fails if a segment reveals a longer lookback. When the template rewrites history, the
    current sample ends unchanged and the next one repeats the rewritten history without spans.
    ``n_rewrites`` counts the rewrites so far in the segment.

    Null roles and texts are treated as empty, and an empty text has an empty span. A single text is
    never split. Rows with a null ``conv_id`` form one conversation. Rows are ordered by ``turn``,
    nulls last, with ties broken by role, the first 64 characters of the text, and its hash.
    Duplicate rows are not removed. Empty input produces no samples.
    """
    normalized_df = turns_df.select(
        *(col(name).cast("bigint") for name in ("conv_id", "turn")),
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turns = collect_list(struct("turn", "role", "text"))
    sorted_turns = sort_array(
        transform(turns, lambda row: struct(_turn_sort_key(row), row.alias("row")))
    )
    segments = _assign_segments(normalized_df, limits).groupBy(
        "conv_id", "segment", "is_long"
    )
    render = partial(
        _render_segments, template=template, loss_roles=frozenset(loss_roles)
    )
    segments = segments.agg(sorted_turns["row"].alias("rows"))
    return segments.mapInArrow(render, from_arrow_schema(_SAMPLE_SCHEMA))


def find_history_rewrites(samples_df: DataFrame) -> DataFrame:
    """Return ``conv_id, turn`` for each turn at which the template changed its earlier output."""
    return samples_df.where("n_rewrites > 0").selectExpr(
        "conv_id", "spans[0].turn AS turn"
    )


def summarize_conversations(
    samples_df: DataFrame, template: ChatTemplate = BRACKET_TEMPLATE
) -> DataFrame:
    """Parse samples into per-conversation counts and digests for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of all ``n_turns`` turns, each followed by a line
    feed. ``loss_chars`` and ``loss_sha256`` cover the unescaped text under the loss mask, and
    ``formatted_chars`` counts all code points. ``whole`` samples are hashed before the shuffle.
    Partial SHA-256 digests cannot be merged, so other conversations are hashed sample by sample.
    """
    schema = from_arrow_schema(_SUMMARY_SCHEMA)
    summaries_df = samples_df.select(*_SAMPLE_SCHEMA.names).mapInArrow(
        partial(_summarize_samples, template=template), schema
    )
    sorted_df = summaries_df.repartition("conv_id").sortWithinPartitions(
        *_SAMPLE_SCHEMA.names[:3]
    )
    return sorted_df.mapInArrow(_merge_summaries, schema).selectExpr(
        "conv_id",
        "n_turns",
        "lower(hex(turns)) AS turns_sha256",
        "loss_chars",
        "lower(hex(loss)) AS loss_sha256",
        "formatted_chars",
    )


def locate_turns(
    render: Callable[[Sequence[Turn]], str], turns: Sequence[Turn], n_context: int = 0
) -> Iterator[tuple[str, list[tuple[int, ...]]]]:
    """Yield each sample's text and the ``start, end, text_start, text_end`` of its new turns.

    The first ``n_context`` turns belong to an earlier segment and are emitted only if rewritten.
    """
    previous = render(turns[:n_context]) if n_context else ""
    spans = []
    n_skipped = len(previous)
    for i in range(n_context, len(turns)):
        role, text = turns[i]
        placeholder = next(
            char for char in PLACEHOLDER_CHARS if char not in text[:1] + text[-1:]
        )
        current, probe = render(turns[: i + 1]), render(
            [*turns[:i], Turn(role, placeholder)]
        )
        text_start, text_end = _find_diff_span(current, probe, placeholder)
        start = len(previous)
        if not current.startswith(previous):
            yield previous[n_skipped:], spans
            # After a rewrite, the previous output cannot locate this turn's opening delimiter.
            start, n_skipped, spans = text_start, 0, []
        spans.append(
            tuple(
                offset - n_skipped
                for offset in (start, len(current), text_start, text_end)
            )
        )
        previous = current
    yield previous[n_skipped:], spans


def _render_turn_delta(template: ChatTemplate, turns: Sequence[Turn]) -> str | None:
    """Return the text that the last turn appends to the output, or None if it rewrites history."""
    previous = template.render(turns[:-1]) if turns[:-1] else ""
    current = template.render(turns)
    return current[len(previous) :] if current.startswith(previous) else None


def _find_diff_span(output: str, probe: str, placeholder: str) -> tuple[int, int]:
    """Return the span where ``output`` differs from ``probe``, or an empty span at its end."""
    if output == probe:
        return len(output), len(output)
    prefix, found, suffix = probe.rpartition(placeholder)
    if found and output.startswith(prefix) and output.endswith(suffix, len(prefix)):
        return len(prefix), len(output) - len(suffix)
    start = _common_prefix_length(output, probe)
    return start, len(output) - _common_prefix_length(
        output[start:][::-1], probe[start:][::-1]
    )


def _common_prefix_length(first: str, second: str) -> int:
    mismatches = (i for i, (a, b) in enumerate(zip(first, second)) if a != b)
    return next(mismatches, min(len(first), len(second)))


def _turn_sort_key(row: Column) -> Column:
    """Build a bounded-size sort key for a ``turn, role, text`` struct."""
    text_prefix = substring(row["text"], 1, TIEBREAK_PREFIX_LENGTH)
    keys = (
        row["turn"].isNull(),
        row["turn"],
        row["role"],
        text_prefix,
        xxhash64(row["text"]),
    )
    return struct(*(key.alias(f"key{i}") for i, key in enumerate(keys)))


def _assign_segments(df: DataFrame, limits: SegmentLimits) -> DataFrame:
    """Add ``segment`` and ``is_long``, copying each segment's last row into the next as context."""
    min_weight = -(-limits.size // limits.turns)
    weight = f"greatest(octet_length(role) + bigint(octet_length(text)), {min_weight})"
    # Wrap the join key in a struct so that null conv_ids match each other.
    df = df.withColumn("key", struct("conv_id"))
    totals_df = df.groupBy("key").agg(expr(f"sum({weight}) AS total"))
    long_keys_df = materialize_for_join(
        totals_df.where(col("total") > limits.size).select("key"), "long"
    )
    if long_keys_df.isEmpty():
        return df.selectExpr("*", "0L AS segment", "false AS is_long")

    # Add a unique id so that duplicate rows also spread across range partitions.
    long_df = df.join(long_keys_df, "key", "left_semi").withColumn(
        "copy", monotonically_increasing_id()
    )
    sort_keys = ["conv_id", _turn_sort_key(struct("turn", "role", "text")), "copy"]
    offsets_df, _ = add_cumulative_offsets(
        materialize(long_df, "turns"), sort_keys, weight
    )
    bounds_df = offsets_df.groupBy("key").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    current_segment = f"(offset - first) DIV {limits.size}"
    next_segment = f"if(offset < last, (offset + {weight} - first) DIV {limits.size}, {current_segment})"
    segmented_df = offsets_df.join(
        materialize_for_join(bounds_df, "extents"), "key"
    ).selectExpr(
        *df.columns,
        f"explode(array_distinct(array({current_segment}, {next_segment}))) AS segment",
        "true AS is_long",
    )
    short_df = df.join(long_keys_df, "key", "left_anti")
    return segmented_df.unionByName(
        short_df.selectExpr("*", "0L AS segment", "false AS is_long")
    )


def _iter_row_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_CHUNK):
            yield batch.slice(start, ROWS_PER_CHUNK).to_pylist()


def _render_segments(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    loss_roles: frozenset[str],
) -> Iterator[pa.RecordBatch]:
    def render_samples(
        conv_id: int, segment: int, is_long: bool, rows: list[dict]
    ) -> Iterator[dict]:
        turns = [
            Turn(template.escape(row["role"]), template.escape(row["text"]))
            for row in rows
        ]
        if is_long and _render_turn_delta(template, turns) != _render_turn_delta(
            template, turns[-2:]
        ):
            raise ValueError(
                f"The template looks too far back to cut conversation {conv_id}."
            )
        n_context = int(segment > 0)
        new_rows = iter(rows[n_context:])
        for n_rewrites, (text, turn_spans) in enumerate(
            locate_turns(template.render, turns, n_context)
        ):
            spans = [
                (row["turn"], row["role"], *span, row["role"] in loss_roles)
                for span, row in zip(turn_spans, new_rows)
            ]
            is_whole = not is_long and len(spans) == len(rows)
            if spans:
                yield dict(
                    zip(
                        _SAMPLE_SCHEMA.names,
                        (conv_id, segment, n_rewrites, is_whole, text, spans),
                    )
                )

    for segments in _iter_row_chunks(batches):
        rendered = [
            sample for segment in segments for sample in render_samples(**segment)
        ]
        yield pa.RecordBatch.from_pylist(rendered, _SAMPLE_SCHEMA)


def _summarize_samples(
    batches: Iterator[pa.RecordBatch], template: ChatTemplate
) -> Iterator[pa.RecordBatch]:
    """Yield each sample's counts and contents, hashing the contents of ``whole`` samples."""

    def summarize_sample(sample: dict) -> dict:
        text, spans = sample["text"], sample["spans"]
        turns = template.parse(text)[-len(spans) if sample["n_rewrites"] else 0 :]
        loss_parts = (
            text[span["text_start"] : span["text_end"]]
            for span in spans
            if span["loss"]
        )
        loss_text = "".join(map(template.unescape, loss_parts))
        transcript = "".join(
            f"{template.unescape(field)}\n" for turn in turns for field in turn
        )
        contents = transcript.encode(), loss_text.encode()
        if sample["whole"]:
            contents = (hashlib.sha256(content).digest() for content in contents)
        values = len(turns), len(loss_text), len(text), *contents
        return sample | dict(zip(_COUNT_COLUMNS + _CONTENT_COLUMNS, values))

    for samples in _iter_row_chunks(batches):
        yield pa.RecordBatch.from_pylist(
            list(map(summarize_sample, samples)), _SUMMARY_SCHEMA
        )


def _merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-sample summaries into one row per conversation. Input must be in sample order."""

    def merge_conversation(conv_id: int, summaries: Iterator[dict]) -> dict:
        counts, digests = dict.fromkeys(_COUNT_COLUMNS, 0), {
            name: hashlib.sha256() for name in _CONTENT_COLUMNS
        }
        for summary in summaries:
            if summary["whole"]:
                return summary
            counts = {name: count + summary[name] for name, count in counts.items()}
            for name, digest in digests.items():
                digest.update(summary[name])
        return (
            counts
            | {"conv_id": conv_id}
            | {name: digests[name].digest() for name in digests}
        )

    summaries = (row for rows in _iter_row_chunks(batches) for row in rows)
    buffer = []
    for conversation in groupby(summaries, itemgetter("conv_id")):
        buffer.append(merge_conversation(*conversation))
        if len(buffer) == ROWS_PER_CHUNK:
            yield pa.RecordBatch.from_pylist(buffer, _SUMMARY_SCHEMA)
            buffer = []
    yield pa.RecordBatch.from_pylist(buffer, _SUMMARY_SCHEMA)

"""Credential detection and redaction, implemented entirely in Spark expressions.

A trigram index prefilters the candidate documents for each rule, and the rule's regex runs only on
those. A rule with no required trigrams runs on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    get,
    greatest,
    inline,
    isnull,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from tastegrid.llm.expressions import let_bind, prefix_scan
from tastegrid.llm.tables import materialize_for_join
from tastegrid.llm.trigrams import MATCH_ALL, find_candidates, required_trigrams

REDACTION_MARKER = "[REDACTED]"
# Indexing by code point needs a linear scan, so redaction splits text into blocks of this length.
BLOCK_CHARACTERS = 256
_SPANS_SCHEMA = "array<struct<start: int, rule: int, end: int, kind: string>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule whose Java regex ``pattern`` must never match the empty string.

    Leftmost non-overlapping matches are reported as spans of ``kind``, unless the capture
    ``group`` is shorter than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Additional credential types with a published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("url_login", r"://[^\s:/@]{1,64}:[^\s:/@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id, spans`` for every row; null or empty ``text`` has no spans.

    Each span has ``start`` and exclusive ``end`` offsets in code points, its ``kind`` and the index
    of its ``rule``. Spans are sorted by start, then rule; spans from different rules may overlap.
    Runtime is roughly linear in text length. Duplicate rows each get their own spans, no other
    columns are read, and empty input returns no rows.
    """
    return _with_spans(docs.select("doc_id", "text"), rules).select(
        "doc.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    marker: str = REDACTION_MARKER,
) -> DataFrame:
    """Replace each run of overlapping secret spans in ``text`` with a single ``marker``.

    All rows and columns are preserved, and ``n_chars``, if present, is updated to the new length.
    Rows without spans are unchanged, including those with null text.
    """
    spans = col("spans")

    def with_text(text: Column) -> Column:
        doc = col("doc").withField("text", text)
        if "n_chars" in docs.columns:
            doc = doc.withField(
                "n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)
            )
        return doc

    redacted_doc = let_bind(_redact_spans(col("doc.text"), spans, marker), with_text)
    doc = when(size(spans) > 0, redacted_doc).otherwise(col("doc"))
    return _with_spans(docs, rules).select(inline(array(doc)))


def _with_spans(docs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``spans``. Null ids bypass the prefilter."""
    queries = {
        rule_index: required_trigrams(rule.pattern)
        for rule_index, rule in enumerate(rules)
    }
    indexed_queries = {
        rule_index: query for rule_index, query in queries.items() if query != MATCH_ALL
    }
    candidates = materialize_for_join(
        find_candidates(docs, indexed_queries), "candidates"
    )
    joined = docs.select("doc_id", struct("*").alias("doc")).join(
        candidates, "doc_id", "left"
    )

    empty_spans = array().cast(_SPANS_SCHEMA)
    span_arrays = [empty_spans]
    for rule_index, rule in enumerate(rules):
        spans = _find_rule_spans(col("doc.text"), rule, rule_index)
        if rule_index in indexed_queries:
            spans = when(
                array_contains("admitted", rule_index) | isnull("doc_id"), spans
            )
        span_arrays.append(coalesce(spans, empty_spans))
    return joined.select("doc", sort_array(concat(*span_arrays)).alias("spans"))


def _find_rule_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return one rule's spans, or null. Offsets are prefix sums of match and gap lengths."""

    def lengths(parts: Column) -> Column:
        return transform(parts, lambda part: F.length(part))

    def make_span(end: Column, length: Column) -> Column:
        return struct(end - length, lit(rule_index), end, lit(rule.kind))

    def build_spans(match_lengths: Column) -> Column:
        gaps = F.slice(lengths(split(text, rule.pattern)), 1, size(match_lengths))
        ends = prefix_scan(
            zip_with(gaps, match_lengths, lambda gap, length: gap + length), add
        )
        spans = zip_with(ends, match_lengths, make_span)
        if rule.min_length:
            group_lengths = lengths(
                regexp_extract_all(text, lit(rule.pattern), rule.group)
            )
            masked_spans = zip_with(
                spans, group_lengths, lambda span, n: when(n >= rule.min_length, span)
            )
            spans = F.filter(masked_spans, lambda span: span.isNotNull())
        return when(size(match_lengths) > 0, spans.cast(_SPANS_SCHEMA))

    return let_bind(
        lengths(regexp_extract_all(text, lit(rule.pattern), 0)), build_spans
    )


def _redact_spans(text: Column, spans: Column, marker: str) -> Column:
    def build_redacted_text(blocks: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first, last = (
                (offset / BLOCK_CHARACTERS).cast("int") for offset in (start, end)
            )
            block_text = concat_ws("", F.slice(blocks, first + 1, last - first + 1))
            return substring(block_text, start % BLOCK_CHARACTERS + 1, end - start)

        def build_segment(start: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            return when(
                start >= prev_end, concat(slice_text(prev_end, start), lit(marker))
            )

        suffix = slice_text(element_at(max_ends, -1), size(blocks) * BLOCK_CHARACTERS)
        return concat_ws("", transform(spans["start"], build_segment), suffix)

    max_ends = prefix_scan(spans["end"], greatest)
    text_blocks = regexp_extract_all(text, lit(f"(?s).{{1,{BLOCK_CHARACTERS}}}"), 0)
    return let_bind(
        text_blocks,
        lambda blocks: let_bind(
            max_ends, lambda ends: build_redacted_text(blocks, ends)
        ),
    )

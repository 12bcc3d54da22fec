"""Find, merge and replace text spans with built-in functions, in near-linear time regardless of the number of spans.

A span is a struct with ``start`` (inclusive) and ``end`` (exclusive), both zero-based code point offsets.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    concat,
    count_if,
    decode,
    encode,
    get,
    greatest,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

CONTEXT_CHARS = 64

_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern`` as spans. The pattern must not match the empty string.

    Each span also has ``kind``, the matched text as ``value``, and up to ``CONTEXT_CHARS`` characters ``before`` and
    ``after`` it, excluding other matches. Offsets are prefix sums of the lengths of the matches and the gaps.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        ends = _prefix_sums(
            transform(matches, lambda value, i: length(gaps[i]) + length(value))
        )
        return transform(
            ends,
            lambda end, i: struct(
                lit(kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans_or_empty)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``replacement(span)``. Spans may be unsorted and may overlap."""

    def rebuild_text(
        utf32_bytes: Column, sorted_entries: Column, ends: Column
    ) -> Column:
        # With starts and ends sorted separately, uncovered text lies between an end and the next start.
        def extract_gap(i: Column, stop: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            gap_bytes = substring(
                utf32_bytes, 4 * start + 1, 4 * greatest(stop - start, lit(0))
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), gap_bytes), "UTF-32")

        segments = transform(
            sorted_entries,
            lambda entry, i: concat(extract_gap(i, entry["start"]), entry["filler"]),
        )
        return concat(array_join(segments, ""), extract_gap(size(ends), length(text)))

    entries = transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"), replacement(span).alias("filler")
        ),
    )
    # Slicing a string is O(offset); slicing fixed-width UTF-32 bytes is independent of the offset.
    inputs = struct(
        encode(text, "UTF-32").alias("points"),
        sort_array(entries).alias("ordered"),
        sort_array(spans["end"]).alias("ends"),
    )
    replaced = let(
        inputs, lambda args: rebuild_text(args["points"], args["ordered"], args["ends"])
    )
    return when(size(spans) > 0, replaced).otherwise(text)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``."""
    return replace_spans(
        text, spans, lambda span: concat(lit("["), upper(span["kind"]), lit("]"))
    )


def with_island_ids(
    ranges: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Add an ``island`` ID shared by ranges with the same key that overlap or touch, directly or transitively."""
    window = Window.partitionBy(*keys).orderBy(start, end)
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return ranges.withColumn("island", start > prev_max_end).withColumn(
        "island", count_if("island").over(window)
    )


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending to an accumulator would copy it for every element."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            sums, lambda total, i: total + coalesce(get(sums, i - stride), lit(0))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(values)).cast("int")), values, scan_step
        )

    return let(numbers, scan)

"""Array expressions that scale near-linearly with the number of matches in a text."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once even if it is used inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers, doubling the stride each pass.

    Appending to an accumulator would copy it at every element.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(items: Column) -> Column:
        last_step = log2(greatest(size(items), lit(1))).cast("int")
        return aggregate(sequence(lit(0), last_step), items, scan_step)

    return let(values, scan)


def find_match_spans(
    text: Column, pattern: Column, length_fn: Callable[[Column], Column] = length
) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``, which must not be zero-length.

    Each span has its ``value``, its ``start`` and exclusive ``end`` in the units of ``length_fn``,
    and the text ``before`` and ``after`` it, up to the neighbouring matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        lengths = transform(
            matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return transform(
            prefix_scan(lengths, operator.add),
            lambda end, i: struct(
                (end - length_fn(matches[i])).alias("start"),
                end.alias("end"),
                matches[i].alias("value"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = let(split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, pattern, 0), build_spans_or_empty)


def sweep_filter_spans(
    spans: Column, predicate: Callable[[Column, Column, Column], Column]
) -> Column:
    """Filter ``spans``, which must be sorted by ``start``, in one sweep.

    ``predicate`` receives a span, the maximum preceding ``end`` (or 0), and the next span or null.
    """

    def sweep(ordered: Column, max_ends: Column) -> Column:
        return F.filter(
            ordered,
            lambda span, i: predicate(
                span, coalesce(get(max_ends, i - 1), lit(0)), get(ordered, i + 1)
            ),
        )

    return let(
        spans,
        lambda ordered: let(
            prefix_scan(ordered["end"], greatest), lambda ends: sweep(ordered, ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, repl: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``repl(span)``.

    ``spans`` must be non-empty and sorted by ``start``. Offsets are in code points. Overlapping
    spans are merged and use the first span's replacement.
    """

    def rewrite(chars: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            sliced = transform(sequence(start, end - 1), lambda i: chars[i])
            return when(start < end, array_join(sliced, "")).otherwise("")

        def build_segment(span: Column, i: Column) -> Column:
            pos = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                span["start"] >= pos, concat(slice_text(pos, span["start"]), repl(span))
            )

        tail = slice_text(array_max(max_ends), size(chars))
        return concat(array_join(transform(spans, build_segment), ""), tail)

    # Split into characters once; ``substring`` would rescan the text from the start for every span.
    return let(
        split(text, ""),
        lambda chars: let(
            prefix_scan(spans["end"], greatest), lambda ends: rewrite(chars, ends)
        ),
    )

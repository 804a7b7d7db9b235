"""Finding and rewriting spans of text with built-in SQL functions only.

A span is a struct of ``kind``, ``start``, ``end`` and ``replacement``. Positions count code points
from 0, and the end is exclusive. Nothing here takes quadratic time in a long text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, whose lambdas would evaluate it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def span(kind: Column, match: Column, replacement: Column) -> Column:
    """A span at the position of ``match``."""
    return F.struct(
        kind.alias("kind"),
        match["start"].alias("start"),
        match["end"].alias("end"),
        replacement.alias("replacement"),
    )


def empty_spans() -> Column:
    """An empty array of spans."""
    return F.array().cast(SPANS_TYPE)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of an array, by doubling the distance in each pass."""

    def widen(partial: Column, distance: Column) -> Column:
        return F.transform(
            partial,
            lambda own, place: F.coalesce(
                combine(own, F.get(partial, place - distance)), own
            ),
        )

    def passes(array: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(powers, lambda p: F.pow(2.0, p).cast("int")), array, widen
        )

    return let(values.cast("array<int>"), passes)


def find_matches(text: Column, pattern: str) -> Column:
    """``start``, ``end`` and ``value`` of the leftmost matches of a pattern that is never empty."""

    def located(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            _prefix_scan(strides, lambda own, earlier: own + earlier),
            values,
            lambda end, value: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def replace_spans(text: Column, spans: Column, keep_length: bool = False) -> Column:
    """The text with each span replaced; overlapping spans share the replacement of the first.

    With ``keep_length``, every covered character becomes a space instead.
    """
    by_position = F.array_sort(
        F.transform(
            spans,
            lambda each: F.struct(
                each["start"].alias("start"),
                (-each["end"]).alias("longest_first"),
                each["end"].alias("end"),
                each["replacement"].alias("replacement"),
            ),
        )
    )

    def assemble(characters: Column, ordered: Column, covered: Column) -> Column:
        def before(place: Column) -> Column:
            return F.coalesce(F.get(covered, place - 1), F.lit(0))

        def between(start: Column, end: Column) -> Column:
            length = F.greatest(end - start, F.lit(0))
            return F.array_join(F.slice(characters, start + 1, length), "")

        def piece(each: Column, place: Column) -> Column:
            if keep_length:
                mask = F.repeat(
                    F.lit(" "), each["end"] - F.greatest(each["start"], before(place))
                )
            else:
                mask = F.when(
                    each["start"] >= before(place), each["replacement"]
                ).otherwise("")
            return F.concat(between(before(place), each["start"]), mask)

        tail = between(before(F.size(ordered)), F.size(characters))
        return F.concat(F.array_join(F.transform(ordered, piece), ""), tail)

    def with_order(ordered: Column) -> Column:
        return let(
            _prefix_scan(ordered["end"], lambda own, earlier: F.greatest(own, earlier)),
            lambda covered: let(
                F.split(text, ""), lambda chars: assemble(chars, ordered, covered)
            ),
        )

    return F.when(F.size(spans) > 0, let(by_position, with_order)).otherwise(text)


def format_spans(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )

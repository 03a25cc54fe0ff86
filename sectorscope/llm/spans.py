"""Positions of pattern matches in a text, from Spark's own expressions.

Spark returns matched texts but not where they stand.  Here a replacement puts a control character around
every match, a split at it leaves what lies outside and inside of matches in turn, and summing up lengths
gives each match's first and last code point.  All functions return ``array<struct<start,end,text>>``,
ordered, with ``end`` exclusive.  They expect a text that ``clean`` has freed from the control characters
used here (exchanged for others, one for one, so positions stay).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BORDER, INNER, PLAIN = "\x01", "\x02", "\x03"
NO_SPANS = "array<struct<start:bigint,end:bigint,text:string>>"
BLOCK = 128


def clean(text: Column) -> Column:
    """Null becomes empty, and the control characters used as borders become others."""
    return F.translate(F.coalesce(text, F.lit("")), BORDER + INNER, PLAIN * 2)


def bound(value: Column, body) -> Column:
    """``body(value)``, with ``value`` worked out once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def collected(items: Column, kind: str, start: dict[str, Column], step, enter=lambda passed, block: []) -> Column:
    """What a fold over ``items`` appends to its field ``found`` (an array of type ``kind``), in order.

    Appending copies an array.  So the items are folded in blocks: once to learn the state in which each block
    begins, and once more for what it finds.  This keeps the work nearly linear in their number.  ``start`` has
    the first values of the fields that pass from block to block; ``enter`` makes all others from these and the block.
    """

    def folded(block: Column, before: Column, finish) -> Column:
        passed = {name: before[name] for name in start}
        fields = [value.alias(name) for name, value in passed.items()]
        return F.aggregate(block, F.struct(*fields, *enter(passed, block), F.array().cast(kind).alias("found")), step, finish)

    def of(whole: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.greatest(F.ceil(F.size(whole) / BLOCK).cast("int") - 1, F.lit(0)))
        block = lambda i: F.slice(whole, i * BLOCK + 1, BLOCK)
        state = lambda done: F.struct(*[done[name].alias(name) for name in start])
        first = F.array(F.struct(*[value.alias(name) for name, value in start.items()]))
        begins = F.aggregate(numbers, first, lambda known, i: F.array_append(known, folded(block(i), F.get(known, i), state)))
        return bound(begins, lambda known: F.flatten(F.transform(numbers, lambda i: folded(block(i), F.get(known, i), lambda done: done["found"]))))

    return bound(items, of)


def spans_of_parts(parts: Column) -> Column:
    """Spans of the odd parts of a text that was split at the borders."""

    def add(so_far: Column, part: Column) -> Column:
        end = so_far["at"] + F.length(F.replace(part, F.lit(INNER), F.lit("")))
        span = F.struct(so_far["at"].alias("start"), end.alias("end"), part.alias("text"))
        found = F.when(so_far["inside"], F.array_append(so_far["found"], span)).otherwise(so_far["found"])
        return F.struct(end.alias("at"), (~so_far["inside"]).alias("inside"), found.alias("found"))

    start = {"at": F.lit(0).cast("bigint"), "inside": F.lit(False)}
    return collected(parts, NO_SPANS, start, add)


def matches(text: Column, pattern: str, hint: Column | None = None, replacement: str = "$0") -> Column:
    """Spans of the leftmost matches of ``pattern`` that don't overlap.

    Texts where ``hint`` is false are taken to have none, which spares them the work.  ``replacement`` may
    put ``INNER`` between groups to mark a place inside the match; it doesn't count in positions.
    """
    marked = F.regexp_replace(text, F.lit(pattern), F.lit(f"{BORDER}{replacement}{BORDER}"))
    found = spans_of_parts(F.split(marked, BORDER))
    hint = text.rlike(pattern) if hint is None else hint
    return F.when(hint, found).otherwise(F.array().cast(NO_SPANS))


def count_of(spans: str, kind: str) -> Column:
    """Number of spans of one kind, as the column ``n_<kind>``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

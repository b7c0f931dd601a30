"""Matches of regular expressions with their places, from built-in functions only.

Splitting a text at a pattern and extracting the pattern's matches walk the text
the same way, so piece lengths and match lengths add up to the places. Places
count code points; ends are exclusive. Every pattern used here must not match
the empty string and avoids backtracking (possessive repeats), so time grows
with the length of the text even for very long ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, functions as F

from takeover_watch.llm.documents import let

#: ``before``: the end of the text between the previous match and this one.
SPAN = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"

#: Items whose states are gathered in one piece of a scan.
PIECE = 128


def find(text: Column, pattern: str, kind: int, needs: tuple[str, ...] = ("",)) -> Column:
    """All leftmost, non-overlapping matches of ``pattern`` in ``text``, tagged ``kind``.

    Every match must contain one of the strings ``needs``; texts without them,
    which a plain search rules out quickly, are not matched at all.
    """
    none = F.array().cast(SPAN)
    steps = F.filter(F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern),
        lambda value, gap: F.struct(value.alias("value"), (F.length(gap) + F.length(value)).alias("step"),
                                    F.right(gap, F.lit(64)).alias("before"))),
        lambda m: m["value"].isNotNull())  # the piece after the last match

    def placed(steps: Column) -> Column:
        return F.zip_with(steps, scan(steps, F.lit(0), lambda at, m: at + m["step"]), lambda m, end: F.struct(
            (end - F.length(m["value"])).alias("start"), F.lit(kind).alias("kind"), end.alias("end"), m["value"], m["before"]))

    possible = reduce(or_, [text.contains(x) for x in needs])
    return F.when(possible & text.rlike(pattern), let(steps, placed)).otherwise(none)


def scan(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item, where ``step(state, item)`` gives the next state from ``start`` on.

    Appending copies an array, so states are gathered in short pieces that are joined at
    the end. That keeps the time in proportion to the items.
    """
    def piece(begin: Column, part: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            return let(step(done["state"], item), lambda state: F.struct(
                state.alias("state"), F.concat(done["states"], F.array(state)).alias("states")))

        return F.aggregate(part, F.struct(begin.alias("state"), F.slice(F.array(start), 1, 0).alias("states")), add)

    def all_pieces(items: Column) -> Column:
        parts = F.transform(F.sequence(F.lit(0), F.call_function("div", F.size(items), F.lit(PIECE)).cast("int")),
                            lambda k: F.slice(items, k * PIECE + 1, F.lit(PIECE)))
        none = F.slice(F.array(F.array(start)), 1, 0)
        return F.aggregate(parts, F.struct(start.alias("state"), none.alias("pieces")), lambda done, part: let(
            piece(done["state"], part), lambda new: F.struct(
                new["state"].alias("state"), F.concat(done["pieces"], F.array(new["states"])).alias("pieces"))),
            lambda done: F.flatten(done["pieces"]))

    return let(items, all_pieces)


def marked_overlaps(spans: Column, taken: Column) -> Column:
    """Each span with ``hit``: whether it overlaps one of ``taken``. Both may come in any order.

    In order of their starts, a span is hit by the furthest end among those taken before
    it or by the nearest start among those after it.
    """
    def entry(s: Column, mine: int, span: Column) -> Column:
        return F.struct(s["start"].alias("start"), F.lit(mine).alias("mine"), s["end"].alias("end"), span.alias("span"))

    def ordered(spans: Column, taken: Column) -> Column:
        missing = F.get(F.slice(spans, 1, 0), F.lit(0))
        return F.sort_array(F.concat(F.transform(spans, lambda s: entry(s, 1, s)),
                                     F.transform(taken, lambda s: entry(s, 0, missing))))

    def compared(order: Column) -> Column:
        furthest = scan(order, F.lit(0), lambda end, s: F.when(s["mine"] == 1, end).otherwise(F.greatest(end, s["end"])))
        nearest = scan(F.reverse(order), F.lit(2 ** 31 - 1), lambda at, s: F.when(s["mine"] == 1, at).otherwise(s["start"]))
        hits = F.zip_with(furthest, F.reverse(nearest), lambda end, at: F.struct(end.alias("end"), at.alias("at")))
        both = F.zip_with(order, hits, lambda s, h: F.struct(
            s["mine"].alias("mine"), s["span"].alias("span"), ((h["end"] > s["start"]) | (h["at"] < s["end"])).alias("hit")))
        return F.transform(F.filter(both, lambda s: s["mine"] == 1),
                           lambda s: F.struct(s["span"].alias("span"), s["hit"].alias("hit")))

    def checked(spans: Column, taken: Column) -> Column:
        untouched = F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(False).alias("hit")))
        return F.when((F.size(spans) == 0) | (F.size(taken) == 0), untouched).otherwise(let(ordered(spans, taken), compared))

    return let(spans, lambda spans: let(taken, lambda taken: checked(spans, taken)))


def joined(spans: Column, names: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans by start, then kind, comma-joined."""
    label = F.array(*[F.lit(n) for n in names])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.get(label, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

"""Small column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Spark inlines a column into every place that uses it; inside a higher-order function
    that would compute it again for each element. Binding it as a lambda variable avoids that.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def running(values: Column, step: Callable[[Column, Column], Column], part: int = 256) -> Column:
    """The values of an int array combined from its first element up to each, for example sums or maxima.

    Appending to an array copies it, so this is done within parts, then over the parts' last elements.
    """
    def scan(a: Column) -> Column:
        return F.aggregate(a, F.lit([]).cast("array<int>"), lambda done, x: F.array_append(
            done, F.coalesce(step(F.element_at(F.when(F.size(done) > 0, done), -1), x), x)))

    def join(parts: Column) -> Column:
        return let(scan(F.transform(parts, lambda p: F.element_at(p, -1))), lambda ends: F.flatten(F.transform(
            parts, lambda p, k: F.transform(p, lambda x: F.coalesce(step(F.get(ends, k - 1), x), x)))))

    count = F.ceil(F.size(values) / part).cast("int")
    parts = F.transform(F.sequence(F.lit(0), count - 1), lambda k: scan(F.slice(values, k * part + 1, part)))
    return F.when(F.size(values) <= part, scan(values)).otherwise(let(parts, join))


def spans(text: Column, rank: int, kind: str, pattern: str | Column, least: int = 1) -> Column:
    """All matches of a pattern as structs of start, rank, end, kind and value.

    Places are in code points, ends exclusive. The value is the pattern's first group; matches in
    which it is shorter than ``least`` are left out. Sorting spans orders them by start, then rank.
    """
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                           F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))

    def placed(found: Column) -> Column:
        # what lies between the matches gives their positions
        gaps = F.transform(F.split(text, pattern), F.length)
        lengths = let(gaps, lambda g: F.transform(found, lambda m, i: F.get(g, i) + F.length(m["match"])))
        return let(running(lengths, lambda a, b: a + b), lambda ends: F.filter(F.transform(found, lambda m, i: F.struct(
            (F.get(ends, i) - F.length(m["match"])).alias("start"), F.lit(rank).alias("rank"), F.get(ends, i).alias("end"),
            F.lit(kind).alias("kind"), m["value"].alias("value"))), lambda s: F.length(s["value"]) >= least))

    return F.when(F.rlike(text, F.lit(pattern)), let(matches, placed)).otherwise(F.from_json(F.lit("[]"), SPANS))


def replace_spans(text: Column, found: Column, value: Callable[[Column], Column], block: int = 4096) -> Column:
    """``text`` with ``value(span)`` in place of each of its sorted spans.

    Of overlapping spans the first is replaced, and the rest of the others is dropped.
    """
    def replaced(blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            # a place in a long text is far to reach, so only the blocks around it are joined
            first = F.floor(start / block).cast("int")
            near = F.array_join(F.slice(blocks, first + 1, F.floor(end / block).cast("int") - first + 1), "")
            return F.when(end > start, near.substr(start - first * block + 1, end - start)).otherwise("")

        def join(ends: Column) -> Column:
            before = lambda i: F.coalesce(F.get(ends, i - 1), F.lit(0))
            parts = F.transform(found, lambda s, i: F.when(s["start"] >= before(i), F.concat(between(before(i), s["start"]), value(s))).otherwise(""))
            return F.concat(F.array_join(parts, ""), between(before(F.size(found)), F.length(text)))

        return let(running(F.transform(found, lambda s: s["end"]), F.greatest), join)

    return F.when(F.size(found) > 0, let(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block}}}"), F.lit(0)), replaced)).otherwise(text)

"""Built-in expressions over arrays and texts that stay fast when one row holds very many items."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even if it is used inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    """The sum of an array, as a double."""
    return F.aggregate(values, F.lit(0.0), lambda so_far, value: so_far + value)


def in_blocks(values: Column) -> Column:
    """An array of n items as blocks of about the square root of n. An empty one is one block."""
    size = F.greatest(F.size(values), F.lit(1))
    width = F.ceil(F.sqrt(size)).cast("int")
    return F.transform(
        F.sequence(F.lit(1), size, width), lambda at: F.slice(values, at, width)
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of integers that aren't negative, each including its own item.

    Appending copies an array, so that is only done within a block and over the blocks' totals.
    """

    def scan(items: Column, first: Column) -> Column:
        def append(done: Column, item: Column) -> Column:
            return F.concat(done, F.array(combine(F.element_at(done, -1), item)))

        return F.aggregate(items, F.array(first), append)

    def over(blocks: Column) -> Column:
        def finish(carried: Column) -> Column:
            return F.transform(
                blocks, lambda b, n: F.slice(scan(b, carried[n]), 2, F.size(b))
            )

        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        return F.flatten(let(scan(totals, F.lit(0)), finish))

    return let(let(values, in_blocks), over)


def find_match_spans(text: Column, pattern: str) -> Column:
    """The leftmost matches of a pattern: their ``start`` from 0, ``end`` and ``text``.

    Positions count code points. They are running sums of the lengths of matches and of the gaps
    between them, and a text without a match is searched only once.
    """

    def located(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(found))
        steps = F.zip_with(
            gaps, found, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(found, prefix_scan(steps, lambda a, b: a + b), _make_span)
        return F.when(F.size(found) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), located)


def extract_span_texts(text: Column, spans: Column) -> Column:
    """The texts of one or more spans that are in order and don't overlap.

    Finding a position means counting from the start, so each block's part is cut out first.
    """

    def cut(source: Column, start: Column, end: Column) -> Column:
        return F.substr(source, start + 1, end - start)

    def of_block(block: Column) -> Column:
        first = block[0]["start"]
        return let(
            cut(text, first, F.element_at(block, -1)["end"]),
            lambda part: F.transform(
                block, lambda s: cut(part, s.start - first, s.end - first)
            ),
        )

    return F.flatten(F.transform(let(spans, in_blocks), of_block))


def _make_span(match: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(match)).alias("start"), end.alias("end"), match.alias("text")
    )

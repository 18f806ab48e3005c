"""Spans found in texts, and how they are reported."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int, int, bool]  # position of its kind in the kinds' list, start, end, by rule

SPANS = "array<struct<kind:int,start:int,end:int,rule:boolean>>"
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()),
                                  ("end", pa.int32()), ("rule", pa.bool_())]))


def find_spans(docs: DataFrame, finder: Callable[[], Callable[[list[str]], list[list[Span]]]]
               ) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``; ``finder`` makes a task's function on texts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_of = finder()
        for batch in batches:
            found = spans_of([x or "" for x in batch.column("text").to_pylist()])
            rows = [[dict(zip(("kind", "start", "end", "rule"), x)) for x in spans]
                    for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, ARROW_SPANS)],
                                             names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, f"doc_id long, spans {SPANS}")


def by_rule(spans: str = "spans") -> Column:
    return F.filter(spans, lambda x: x["rule"])


def count_kind(kind: int) -> Column:
    """Number of spans of a kind that a rule found."""
    return F.size(F.filter("spans", lambda x: x["rule"] & (x["kind"] == kind))).cast("long")


def listed(spans: Column | str, kinds: list[str]) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*[F.lit(x) for x in kinds])
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(names, x["kind"]), x["start"], x["end"])), ",")


class SpanIndex:
    """Answers whether spans meet or cover another one, by binary search.

    Ordered by start, the furthest end so far tells both, also where spans overlap each other.
    """

    def __init__(self, spans: list[Span]) -> None:
        ordered = sorted(x[1:3] for x in spans)
        self.starts = [start for start, _ in ordered]
        self.reach = [0, *accumulate((end for _, end in ordered), max)]

    def meet(self, start: int, end: int) -> bool:
        return self.reach[bisect_left(self.starts, end)] > start

    def cover(self, start: int, end: int) -> bool:
        return bisect_right(self.starts, start) > 0 and self.reach[
            bisect_right(self.starts, start)] >= end

"""Right-closed histogram bins with text labels.

A value's bin is the number of edges strictly below it, so a value equal to
an edge belongs to the bin that edge closes, and both tails are open. Null
and NaN give a null bin. Bins are native expressions (one comparison per
edge, summed), so they stay inside whole-stage codegen; labels are looked up
after aggregating, from a literal array.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BinSpec:
    """Sorted edges plus one label per bin (``len(edges) + 1`` labels)."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self):
        if list(self.edges) != sorted(self.edges):
            raise ValueError("edges must be sorted")
        if len(self.labels) != len(self.edges) + 1:
            raise ValueError("need one label per bin")


def _num(x: float, integer: bool) -> str:
    return str(int(x)) if integer else repr(float(x))


def make_bins(edges, first: list[str], last: str, integer: bool = False) -> BinSpec:
    """Labels ``lo~hi`` between consecutive edges, with given first and last labels.

    ``first`` holds the labels of the lowest ``len(first)`` bins (the open
    bin below the first edge, then any inner bins named specially, such as
    ``=0.0``); the other inner bins are labelled from their edges and the
    open bin above the last edge is ``last``.
    """
    edges = tuple(float(e) for e in edges)
    inner = [f"{_num(lo, integer)}~{_num(hi, integer)}" for lo, hi in zip(edges, edges[1:])]
    labels = list(first) + inner[len(first) - 1 :] + [last]
    return BinSpec(edges, tuple(labels))


# Trip distance in miles: edges 0, 10, ..., 90; '<0' below, '>90' above.
DISTANCE_BINS = make_bins(range(0, 100, 10), ["<0"], ">90", integer=True)
# Total price in dollars: edges 0, 5, ..., 50, 60, 70; '=0' for zero or less.
TOTAL_BINS = make_bins(list(range(0, 55, 5)) + [60, 70], ["=0"], ">70", integer=True)
# Total price for the independence test: one more edge at -5.
TOTAL_TEST_BINS = make_bins([-5] + list(range(0, 55, 5)) + [60, 70], ["<-5"], ">70", integer=True)
# Tip in dollars: edges -0.5, 0.0, 0.5, ..., 29.5; '=0.0' for (-0.5, 0].
TIP_BINS = make_bins([i / 2 for i in range(-1, 60)], ["<-0.5", "=0.0"], ">29.5")
# Tip share of the total in 1% steps: edges 0.0, 0.01, ..., 0.5.
RATIO_BINS = make_bins([k / 100 for k in range(0, 51)], ["=0.0"], ">0.5")
# Tip share of the total in 2% steps: edges 0.0, 0.02, ..., 1.0.
RATIO_WIDE_BINS = make_bins([k / 50 for k in range(0, 51)], ["=0.0"], ">1.0")


def _uniform_step(edges: tuple[float, ...]) -> float | None:
    """The common step of evenly spaced edges (within float noise), else None."""
    if len(edges) < 3:
        return None
    step = (edges[-1] - edges[0]) / (len(edges) - 1)
    if step <= 0 or any(abs((b - a) - step) > 1e-9 * max(1.0, abs(step)) for a, b in zip(edges, edges[1:])):
        return None
    return step


def bin_index(value: Column | str, spec: BinSpec) -> Column:
    """Number of edges strictly below ``value``; null for null or NaN.

    Short edge lists compare against every edge. Long evenly spaced lists
    guess the bin arithmetically and correct the guess by comparing with the
    two neighbouring edges themselves, so the result is the same exact count
    while the generated code stays small enough for the JIT.
    """
    v = F.col(value) if isinstance(value, str) else value
    edges = spec.edges
    step = _uniform_step(edges)
    if step is None or len(edges) <= 16:
        count = F.lit(0)
        for edge in edges:
            count = count + (v > F.lit(edge)).cast("int")
    else:
        n = len(edges)
        arr = F.array(*[F.lit(e) for e in edges])
        scaled = F.least(F.greatest((v - F.lit(edges[0])) / F.lit(step), F.lit(1.0)), F.lit(float(n)))
        guess = F.ceil(scaled).cast("int")
        count = (
            F.when(v <= F.lit(edges[0]), F.lit(0))
            .when(v <= F.element_at(arr, guess), guess - 1)
            .when((guess < n) & (v > F.try_element_at(arr, guess + 1)), guess + 1)
            .otherwise(guess)
        )
    return F.when(v.isNotNull() & ~F.isnan(v), count)


def bin_label(index: Column | str, spec: BinSpec) -> Column:
    """The label of a bin index; null for a null index."""
    i = F.col(index) if isinstance(index, str) else index
    return F.when(i.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in spec.labels]), i + 1))


def tip_share(tip: Column | str, total: Column | str) -> Column:
    """Tip over the total price (not the fare), rounded half up to 9 decimals.

    Rounding first keeps ratios such as 0.7 / 10 in the bin a person expects.
    """
    t = F.col(tip) if isinstance(tip, str) else tip
    s = F.col(total) if isinstance(total, str) else total
    return F.round(F.try_divide(t, s), 9)

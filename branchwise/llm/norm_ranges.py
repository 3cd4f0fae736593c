"""Partition vectors by norm, so that a few large-norm outliers do not degrade the whole index.

Inner product hashing scales vectors by their maximum norm. If most norms are far smaller, the
scaled vectors are hard to distinguish and a query must probe most buckets (Yan et al., 2018).
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Norms within a range differ by about this factor, unless that would require too many ranges.
RANGE_RATIO = 1.1
MAX_RANGES = 6

# Ratio of the log-scale norm histogram bins. Fewer than 40,000 bins cover all possible norms.
_BIN_RATIO = 1.02


class NormRange(NamedTuple):
    """A range of norms from ``shortest`` to ``radius`` that contains ``rows`` vectors."""

    radius: float
    shortest: float
    rows: int

    def with_next(self, lower: "NormRange") -> "NormRange":
        return NormRange(self.radius, lower.shortest, self.rows + lower.rows)


def norm() -> Column:
    """Return the Euclidean norm of the ``vector`` column."""
    return F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda total, value: total + value**2)
    )


def compute_norm_ranges(vectors: DataFrame) -> list[NormRange]:
    """Group the values of the ``norm`` column into ranges, in descending order."""
    bins = vectors.groupBy(F.floor(F.log(_BIN_RATIO, "norm")))
    bin_stats = bins.agg(F.max("norm"), F.min("norm"), F.count("*")).collect()
    ranges: list[NormRange] = []
    for norm_range in sorted((NormRange(*row[1:]) for row in bin_stats), reverse=True):
        if ranges and norm_range.radius * RANGE_RATIO >= ranges[-1].radius:
            norm_range = ranges.pop().with_next(norm_range)
        ranges.append(norm_range)

    def compute_merge_cost(index: int) -> float:
        upper, lower = ranges[index - 1 : index + 1]
        return lower.rows * math.log(upper.radius / (lower.radius or upper.radius))

    while len(ranges) > MAX_RANGES:
        index = min(range(1, len(ranges)), key=compute_merge_cost)
        ranges[index - 1 : index + 1] = [ranges[index - 1].with_next(ranges[index])]
    return ranges

"""Threshold scales that map a metric to a level, a severity or a colour."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from waybill.functions.columns import ColumnOrName, as_column

CRITICAL_RISK_SCORE = 80
HIGH_RISK_SCORE = 60


@dataclass(frozen=True)
class ThresholdScale:
    """A mapping from numeric ranges to labels.

    Attributes:
        steps: ``(threshold, label)`` pairs in descending order. Each threshold is a lower bound.
        lowest: The default label, used for nulls and values that meet no threshold.
        inclusive: Whether a value equal to a threshold meets it.
    """

    steps: tuple[tuple[float, str], ...]
    lowest: str
    inclusive: bool = False

    def grade(self, metric: ColumnOrName) -> Column:
        metric = as_column(metric)
        return self.grade_by(
            lambda threshold: (
                metric >= threshold if self.inclusive else metric > threshold
            )
        )

    def grade_by(self, predicate: Callable[[float], Column]) -> Column:
        """Return the label of the highest threshold that satisfies ``predicate``."""
        cases = [when(predicate(threshold), label) for threshold, label in self.steps]
        return coalesce(*cases, lit(self.lowest))


RISK_LEVELS = ThresholdScale(
    ((CRITICAL_RISK_SCORE, "Critical"), (HIGH_RISK_SCORE, "High"), (30, "Medium")),
    "Low",
    inclusive=True,
)


def severity_rank(severity: ColumnOrName) -> Column:
    """Return a sort key, most severe first: Critical 1, High 2, Medium 3 and anything else 4."""
    severity = as_column(severity)
    return (
        when(severity == "Critical", 1)
        .when(severity == "High", 2)
        .when(severity == "Medium", 3)
        .otherwise(4)
    )

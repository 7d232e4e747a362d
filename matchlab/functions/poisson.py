"""Match-result probabilities from two independent Poisson goal counts."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MOST_GOALS = 7


def goal_probabilities(mean: Column, most: int = MOST_GOALS) -> list[Column]:
    """Probabilities of 0 to ``most`` goals; a mean of 0 surely gives none."""
    return [F.exp(-mean) * F.pow(mean, F.lit(k)) / math.factorial(k) for k in range(most + 1)]


def result_probabilities(home: str, away: str, most: int = MOST_GOALS) -> dict[str, Column]:
    """Home-win, draw and away-win probability over the scores with up to ``most`` goals a side.

    ``home`` and ``away`` name columns with the arrays of goal probabilities. The
    rest of the score grid is left out, so the three sum to at most 1.
    """
    cells = {(i, j): F.get(home, F.lit(i)) * F.get(away, F.lit(j)) for i in range(most + 1) for j in range(most + 1)}

    def total(wanted) -> Column:
        return sum((p for (i, j), p in cells.items() if wanted(i, j)), F.lit(0.0))

    return {"h": total(lambda i, j: i > j), "d": total(lambda i, j: i == j), "a": total(lambda i, j: i < j)}

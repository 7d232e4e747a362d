"""Betting-market columns: margin-free probabilities, spread, entropy, favourite."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUTCOMES = ("H", "D", "A")
# Odds columns per outcome, one per bookmaker feed (main, second, best, average).
ODDS_COLUMNS = {
    "h": ("b365h", "bwh", "maxh", "avgh"),
    "d": ("b365d", "bwd", "maxd", "avgd"),
    "a": ("b365a", "bwa", "maxa", "avga"),
}
ENTROPY_FLOOR = 1e-9


def implied_probability_columns(h: Column, d: Column, a: Column) -> list[Column]:
    """``prob_h, prob_d, prob_a`` (1/odds scaled to sum to 1) and ``overround``.

    Only rows with all three odds present and positive get values.
    """
    ok = h.isNotNull() & d.isNotNull() & a.isNotNull() & (h > 0) & (d > 0) & (a > 0)
    rh, rd, ra = (F.lit(1.0) / h, F.lit(1.0) / d, F.lit(1.0) / a)
    total = rh + rd + ra
    return [
        F.when(ok, rh / total).alias("prob_h"),
        F.when(ok, rd / total).alias("prob_d"),
        F.when(ok, ra / total).alias("prob_a"),
        F.when(ok, total).alias("overround"),
    ]


def sample_sd(*cols: Column) -> Column:
    """Row-wise sample standard deviation of the non-null values; null below two."""
    values = F.array_compact(F.array(*[c.cast("double") for c in cols]))
    n = F.size(values)
    mean = F.try_divide(F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v), n)
    sq = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean))
    return F.when(n >= 2, F.sqrt(F.try_divide(sq, n - 1)))


def market_entropy(ph: Column, pd: Column, pa: Column) -> Column:
    """Shannon entropy of the market's outcome probabilities.

    Nulls are skipped, the rest are scaled to sum to 1 and floored at 1e-9
    before ``-sum p ln p``. No values, or a zero sum, gives 0.
    """
    values = F.array_compact(F.array(ph.cast("double"), pd.cast("double"), pa.cast("double")))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    terms = F.transform(values, lambda v: F.greatest(F.try_divide(v, total), F.lit(ENTROPY_FLOOR)))
    entropy = -F.aggregate(terms, F.lit(0.0), lambda acc, p: acc + p * F.log(p))
    return F.when((F.size(values) == 0) | (total == 0), F.lit(0.0)).otherwise(entropy)


def market_favourite(ph: Column, pd: Column, pa: Column) -> Column:
    """The outcome with the highest probability; ties go to the first of H, D, A."""
    top = F.greatest(ph, pd, pa)
    return (F.when(ph == top, F.lit("H")).when(pd == top, F.lit("D"))
            .when(pa == top, F.lit("A")))


def normalised_home_probability(ph: Column, pd: Column, pa: Column) -> Column:
    """The market's home-win forecast with the margin removed; null unless all three are present."""
    return F.when(ph.isNotNull() & pd.isNotNull() & pa.isNotNull(), F.try_divide(ph, ph + pd + pa))

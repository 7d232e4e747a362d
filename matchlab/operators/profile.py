"""Data profiles: missing values, value shares, summaries, bins, boxes, outliers, correlations.

Scalars that parameterise a pass over the data (a column's range, a mean and
sd) are computed as one aggregate row and read on the driver; everything with
one row per value stays distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def one_row(df: DataFrame):
    """Read a single-row aggregate on the driver."""
    return df.first()


def equal_width_bin(col: Column, lo: float, hi: float, bins: int) -> Column:
    """0-based equal-width bin over [lo, hi], left-closed, the maximum in the last bin.

    A zero-width range puts every value in bin 0.
    """
    if hi is None or lo is None:
        return F.lit(None).cast("int")
    if hi == lo:
        return F.when(col.isNotNull(), F.lit(0))
    raw = F.floor((col - F.lit(lo)) * F.lit(bins) / F.lit(hi - lo))
    return F.least(raw, F.lit(bins - 1)).cast("int")


def pitch_heatmap(events: DataFrame, bins: int = 50) -> DataFrame:
    """Event counts over a ``bins`` x ``bins`` grid spanning the data's own x and y range."""
    located = events.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("x", "y")
    r = one_row(located.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")))
    if r[0] is None:
        return located.sparkSession.createDataFrame(
            [], "bx INT, by INT, n BIGINT")
    cells = located.select(equal_width_bin(F.col("x"), r[0], r[1], bins).alias("bx"),
                           equal_width_bin(F.col("y"), r[2], r[3], bins).alias("by"))
    return cells.groupBy("bx", "by").agg(F.count("*").alias("n"))


def sample_rows(df: DataFrame, key: str, n: int = 80000, seed: int = 42) -> DataFrame:
    """A seeded sample of ``min(n, rows)`` rows without replacement.

    Rows are ranked by a seeded 64-bit hash of ``key`` and the ``n`` lowest
    are kept, so the same seed and input give the same sample. To keep the
    final top-n merge small, rows are first thinned to hashes below a
    threshold that keeps about twice ``n`` rows; when fewer than ``n`` pass,
    the unthinned ranking is used, so the result is the same either way.
    """
    total = df.count()
    if total <= n:
        return df
    ranked = df.withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    fraction = min(1.0, 2.0 * n / total + 1e-3)
    threshold = min(2 ** 63 - 1, -(2 ** 63) + int(fraction * 2 ** 64))
    thinned = ranked.where(F.col("_h") < F.lit(threshold))
    source = thinned if thinned.count() >= n else ranked
    return source.orderBy("_h", key).limit(n).drop("_h")


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Percent missing per column of ``df`` for columns with any missing value.

    Empty strings and NaN are values, not missing. One aggregate pass, then
    unpivoted.
    """
    cols = df.columns
    wide = df.agg(F.count("*").alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = wide.select("_rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
        for i, c in enumerate(cols)])))
    return long.where(F.col("nulls") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name",
        (100.0 * F.col("nulls") / F.col("_rows")).alias("pct_missing"))


def value_distribution(df: DataFrame, column: str) -> DataFrame:
    """Count and share of each non-null value of ``column`` (exact text)."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).count()
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(F.lit(column).alias("column_name"), "value", F.col("count").alias("n"),
                         (F.col("count") / total).alias("share"))


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Mean, median (midpoint of the middle values) and max of each column, ignoring nulls."""
    aggs = []
    for i, c in enumerate(cols):
        v = F.col(c).cast("double")
        aggs += [F.avg(v).alias(f"_a{i}"), F.median(v).alias(f"_m{i}"), F.max(v).alias(f"_x{i}")]
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_a{i}").alias("mean"),
                 F.col(f"_m{i}").alias("median"), F.col(f"_x{i}").alias("max"))
        for i, c in enumerate(cols)])))


def group_mean_band(df: DataFrame, by: list[str], col: str) -> DataFrame:
    """Per group: n, mean, sample sd (null below 2 rows) and the mean +/- 1 sd band."""
    agg = df.groupBy(*by).agg(F.count("*").alias("n"), F.avg(F.col(col).cast("double")).alias("mean"),
                              F.stddev_samp(F.col(col).cast("double")).alias("sd"))
    return agg.select(*by, "n", "mean", "sd", (F.col("mean") - F.col("sd")).alias("lower"),
                      (F.col("mean") + F.col("sd")).alias("upper"))


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Per group: quartiles (linear interpolation), whiskers at 1.5 IQR and the outlier count.

    Quartiles come from an exact per-group percentile; the rows are then joined
    back to their group's fences to find whiskers and outliers in one more
    aggregate.
    """
    v = F.col(col).cast("double")
    q = df.groupBy(by).agg(F.percentile(v, 0.25).alias("q1"), F.percentile(v, 0.5).alias("median"),
                           F.percentile(v, 0.75).alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    rows = df.select(by, v.alias("_v")).where(F.col("_v").isNotNull())
    j = rows.join(q.select(by, "_lo", "_hi"), by)
    inside = F.col("_v").between(F.col("_lo"), F.col("_hi"))
    w = j.groupBy(by).agg(F.min(F.when(inside, F.col("_v"))).alias("lo_whisker"),
                          F.max(F.when(inside, F.col("_v"))).alias("hi_whisker"),
                          F.count_if(~inside).alias("outliers"))
    return q.join(w, by).select(by, "q1", "median", "q3", "lo_whisker", "hi_whisker", "outliers")


def zscore_outliers(df: DataFrame, cols: list[str], z: float = 3.0) -> DataFrame:
    """Per column: rows more than ``z`` population sds from the mean, nulls filled with 0."""
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    stats = one_row(filled.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                               *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]))
    counts = []
    for i, c in enumerate(cols):
        mean, sd = stats[f"m{i}"], stats[f"s{i}"]
        if mean is None or not sd:
            counts.append(F.lit(0).cast("long").alias(f"_o{i}"))
        else:
            counts.append(F.count_if(F.abs((F.col(c) - F.lit(mean)) / F.lit(sd)) > z).alias(f"_o{i}"))
    wide = filled.agg(*counts)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_o{i}").alias("outliers"))
        for i, c in enumerate(cols)])))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair of columns over pairwise-complete rows.

    Each row is unpivoted into one (pair, x, y) row per unordered pair, then a
    group-by per pair computes ``regr_sxy``, ``regr_sxx`` and ``regr_syy``
    (which use only rows where both values are present); partial sums combine
    in each map task, so only one small row per pair and task moves. A
    constant column or fewer than two complete rows gives null. The mirrored
    pairs are added from the same results.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                 F.col(a).cast("double").alias("va"), F.col(b).cast("double").alias("vb"))
        for a, b in pairs])))
    agg = long.groupBy("col_a", "col_b").agg(
        F.regr_sxy("va", "vb").alias("sxy"), F.regr_sxx("va", "vb").alias("sxx"),
        F.regr_syy("va", "vb").alias("syy"), F.regr_count("va", "vb").alias("n"))
    r = F.when((F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0),
               F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))
    upper = agg.select("col_a", "col_b", r.alias("r"))
    lower = upper.where(F.col("col_a") != F.col("col_b")).select(
        F.col("col_b").alias("col_a"), F.col("col_a").alias("col_b"), "r")
    return upper.unionByName(lower)


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of ``col``: left-closed bins, the maximum in the last bin."""
    r = one_row(df.agg(F.min(col), F.max(col)))
    b = equal_width_bin(F.col(col).cast("double"), r[0], r[1], bins)
    return df.where(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(F.count("*").alias("n"))


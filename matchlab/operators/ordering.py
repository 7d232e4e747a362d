"""Exact time-ordered cuts without a global sort in one task.

A time-ordered 80/20 split needs only the key of the row at position
floor(0.8 n); rows before it train, the rest test. That key is found in two
steps that each move little data:

1. rows are counted per match; a running total over days (bounded by the
   calendar) plus a running total within each day locates the match that holds
   the cut;
2. inside that match, the k-th smallest row id is found by counting ids per
   bucket of the id range and narrowing to the bucket holding it, repeated
   until a bucket is small enough to read. No step sorts a whole match, so a
   match carrying a large share of the rows is never one task's work.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 1024
READABLE = 100_000


def kth_smallest(df: DataFrame, col: str, k: int, readable: int = READABLE) -> int:
    """The ``k``-th (0-based) smallest value of integer column ``col`` (duplicates counted).

    Ranges holding at most ``readable`` values are read and sorted on the driver.
    """
    values = df.select(F.col(col).cast("long").alias("v")).where(F.col("v").isNotNull())
    lo, hi = None, None
    while True:
        scope = values if lo is None else values.where(F.col("v").between(lo, hi))
        stats = scope.agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).first()
        if stats["n"] <= readable or stats["lo"] == stats["hi"]:
            if stats["lo"] == stats["hi"]:
                return int(stats["lo"])
            ordered = sorted(r["v"] for r in scope.collect())
            return int(ordered[k])
        lo, hi = stats["lo"], stats["hi"]
        width = (hi - lo) // BUCKETS + 1
        # As decimals, so that differences of values far apart, such as hashes, don't overflow.
        bucket = F.call_function("div", F.col("v").cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)"), F.lit(width).cast("decimal(20,0)"))
        counts = sorted(scope.groupBy(bucket.alias("b")).count().collect(), key=lambda r: r["b"])
        for row in counts:
            if k < row["count"]:
                lo, hi = lo + row["b"] * width, min(hi, lo + (row["b"] + 1) * width - 1)
                break
            k -= row["count"]


def kth_smallest_values(df: DataFrame, col: str, ks: list[int], readable: int = READABLE,
                        buckets: int = BUCKETS) -> dict[int, float]:
    """The ``k``-th (0-based) smallest value of numeric column ``col`` for every ``k`` in ``ks``.

    Nulls and NaN are left out; duplicates count. All targets narrow together:
    each pass counts the values per (range, bucket) in one grouped job, and
    only the buckets holding a target stay in the next pass. A range whose
    values are all equal, or few enough to read, is settled on the driver. Rows
    carry the id of their range through a broadcast join, so a bucket is always
    chosen by the same expression that counted it and no value is lost to
    rounding at a bucket edge.
    """
    spark = df.sparkSession
    v = F.col("v")
    rows = (df.select(F.col(col).cast("double").alias("v")).where(v.isNotNull() & ~F.isnan(v))
            .withColumn("s", F.lit(0)))
    targets = [(k, 0, k) for k in sorted(set(ks))]
    found: dict[int, float] = {}
    while targets:
        live = sorted({s for _, s, _ in targets})
        stats = {r["s"]: r for r in rows.where(F.col("s").isin(live)).groupBy("s").agg(
            F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()}
        small = [s for s in live if stats[s]["lo"] != stats[s]["hi"] and stats[s]["n"] <= readable]
        ordered: dict[int, list[float]] = {s: [] for s in small}
        if small:
            for r in rows.where(F.col("s").isin(small)).collect():
                ordered[r["s"]].append(r["v"])
        open_targets = []
        for k, s, rel in targets:
            if stats[s]["lo"] == stats[s]["hi"]:
                found[k] = float(stats[s]["lo"])
            elif s in ordered:
                found[k] = float(sorted(ordered[s])[rel])
            else:
                open_targets.append((k, s, rel))
        if not open_targets:
            break
        big = sorted({s for _, s, _ in open_targets})
        params = spark.createDataFrame(
            [(s, float(stats[s]["lo"]), (stats[s]["hi"] - stats[s]["lo"]) / buckets) for s in big],
            "s INT, lo DOUBLE, w DOUBLE")
        bucket = F.least(F.floor((v - F.col("lo")) / F.col("w")), F.lit(buckets - 1)).cast("int")
        binned = rows.join(F.broadcast(params), "s").select("v", "s", bucket.alias("b"))
        counts: dict[int, list[tuple[int, int]]] = {}
        for r in binned.groupBy("s", "b").count().collect():
            counts.setdefault(r["s"], []).append((r["b"], r["count"]))
        chosen: dict[tuple[int, int], int] = {}
        targets = []
        for k, s, rel in open_targets:
            for b, c in sorted(counts[s]):
                if rel < c:
                    new_s = chosen.setdefault((s, b), len(chosen))
                    targets.append((k, new_s, rel))
                    break
                rel -= c
        keep = spark.createDataFrame([(s, b, t) for (s, b), t in chosen.items()], "s INT, b INT, t INT")
        rows = binned.join(F.broadcast(keep), ["s", "b"]).select("v", F.col("t").alias("s"))
    return found


def exact_percentiles(df: DataFrame, col: str, levels: list[float],
                      readable: int = READABLE) -> list[float] | None:
    """Exact percentiles of ``col`` at ``levels`` with linear interpolation, as Spark's ``percentile``.

    None when the column has no values. Unlike the ``percentile`` aggregate,
    which merges every distinct value into one task, the ranks are found by
    :func:`kth_smallest_values` in a few grouped passes.
    """
    n = df.where(F.col(col).isNotNull() & ~F.isnan(F.col(col).cast("double"))).count()
    if n == 0:
        return None
    positions = [(n - 1) * q for q in levels]
    ks = [int(math.floor(h)) for h in positions] + [int(math.ceil(h)) for h in positions]
    values = kth_smallest_values(df, col, ks, readable)
    out = []
    for h in positions:
        lower, higher = int(math.floor(h)), int(math.ceil(h))
        lo_v, hi_v = values[lower], values[higher]
        out.append(lo_v if lower == higher or lo_v == hi_v else (higher - h) * lo_v + (h - lower) * hi_v)
    return out


def match_offsets(rows: DataFrame) -> DataFrame:
    """Per match (match_date, match_id): its row count ``n`` and the rows before it in time order.

    Dated matches come first by date, undated last, ties by match id. The
    running total is a window over days plus a window within each day, so no
    window spans all matches.
    """
    per_match = rows.groupBy("match_date", "match_id").agg(F.count("*").alias("n"))
    per_day = per_match.groupBy("match_date").agg(F.sum("n").alias("_day_n"))
    before_day = per_day.select("match_date", F.coalesce(F.sum("_day_n").over(
        Window.orderBy(F.col("match_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_day_offset"))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("match_date").orderBy("match_id").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    m = per_match.select("match_date", "match_id", "n", within.alias("_within"))
    j = m.join(F.broadcast(before_day), m["match_date"].eqNullSafe(before_day["match_date"]))
    return j.select(m["match_date"], "match_id", "n", (F.col("_day_offset") + F.col("_within")).alias("before"))


def before_position(rows: DataFrame, k: int, id_col: str = "id", n: int | None = None) -> Column:
    """A boolean column: true for the first ``k`` rows in (match_date, match_id, id) order.

    ``rows`` needs match_date, match_id and ``id_col``. The cut is computed
    eagerly (a few small aggregates) and returned as a constant comparison.
    """
    n = rows.count() if n is None else n
    if k <= 0:
        return F.lit(False)
    if k >= n:
        return F.lit(True)
    offsets = match_offsets(rows)
    cut = offsets.where((F.col("before") <= k) & (F.col("before") + F.col("n") > k)).first()
    inside = k - cut["before"]
    cut_id = kth_smallest(rows.where((F.col("match_id") == cut["match_id"])
                                     & F.col("match_date").eqNullSafe(F.lit(cut["match_date"]))), id_col, inside)
    date = F.col("match_date")
    cut_date = cut["match_date"]
    if cut_date is None:
        earlier_match = date.isNotNull() | (date.isNull() & (F.col("match_id") < cut["match_id"]))
        same_match = date.isNull() & (F.col("match_id") == cut["match_id"])
    else:
        earlier_match = (date < F.lit(cut_date)) | ((date == F.lit(cut_date)) & (F.col("match_id") < cut["match_id"]))
        same_match = (date == F.lit(cut_date)) & (F.col("match_id") == cut["match_id"])
    return F.coalesce(earlier_match | (same_match & (F.col(id_col) < F.lit(cut_id))), F.lit(False))


def time_split_flag(rows: DataFrame, fraction: float = 0.8, id_col: str = "id") -> Column:
    """True for the first floor(fraction * n) rows in (match_date, match_id, id) order."""
    n = rows.count()
    return before_position(rows, int(fraction * n), id_col, n)


def time_blocks(rows: DataFrame, blocks: int, id_col: str = "id") -> Column:
    """0-based block of each row when rows in time order are cut into ``blocks`` consecutive parts.

    The first n mod blocks parts hold one row more, as in stratified folds
    without shuffling.
    """
    n = rows.count()
    sizes = [n // blocks + (1 if i < n % blocks else 0) for i in range(blocks)]
    block = F.lit(0)
    edge = 0
    for size in sizes[:-1]:
        edge += size
        block = block + (~before_position(rows, edge, id_col, n)).cast("int")
    return block

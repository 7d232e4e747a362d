"""URL filter: host and path rules first, then a character language-model ratio.

Two smoothed variable-order Markov models, one of accepted and one of rejected
URLs, give each character a probability after up to ``ORDER - 1`` preceding
characters. A URL's score is the mean difference of the two log-probabilities
over all its characters after the scheme, query string and fragment included,
and the cut between allow and block is calibrated on labelled URLs that the
models have not seen.

Characters fall into a few classes, so the finished ratio is a dense table of
``CLASSES ** ORDER`` numbers whatever the corpus size. It is looked up by position
inside one expression: scoring neither joins nor shuffles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlab.llm.corpus import lower_ascii, read_corpus
from matchlab.session import cut_lineage

# Letters, one class for all digits, and URL punctuation; anything else, and
# what precedes the first character, is class 0.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0./-_?=&%#"
CLASSES = len(SYMBOLS) + 1
ORDER = 4
SMOOTHING = 2.0
HELD_OUT_SHARE = 5

# (rule, verdict); a rule is a host followed by a path prefix.
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Text from the end of the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_address(url: Column) -> Column:
    """All text after the first ``://``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule whose host is ``host`` or a parent domain of it and whose path starts ``path``; else null."""
    fits = []
    for rule, _ in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        domain, slash, rest = rule.partition("/")
        on_host = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(on_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def with_grams(df: DataFrame, text: Column) -> DataFrame:
    """Add ``_grams``: per character, its class and those of the ``ORDER - 1`` before it as one number."""
    characters = F.filter(F.split(F.translate(lower_ascii(text), "123456789", "000000000"), ""), lambda c: c != "")
    df = df.withColumn("_symbols", F.transform(characters, lambda c: F.instr(F.lit(SYMBOLS), c)))
    padded = F.concat(F.array(*[F.lit(0)] * (ORDER - 1)), "_symbols")
    shifted = [F.slice(padded, i + 1, F.size("_symbols")) for i in range(ORDER)]
    return df.withColumn("_grams", reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x * CLASSES + y), shifted)).drop("_symbols")


def log_ratio_table(labelled: DataFrame) -> DataFrame:
    """One row, ``ratios``: log P(character | accepted) - log P(character | rejected) by gram number.

    ``labelled`` has ``_grams`` and boolean ``accepted``. Each order is smoothed
    towards the next shorter one, so an unseen context falls back by itself.
    Without labelled rows every ratio is 0.
    """
    spark = labelled.sparkSession
    counts = cut_lineage(
        labelled.select("accepted", F.explode("_grams").alias("gram")).groupBy("gram")
        .agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r")))
    table = None
    for order in range(1, ORDER + 1):
        seen = counts.groupBy((F.col("gram") % CLASSES ** order).alias("gram")).agg(F.sum("a").alias("a"), F.sum("r").alias("r"))
        context = seen.groupBy(F.floor(F.col("gram") / CLASSES).alias("context")).agg(F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
        step = (spark.range(CLASSES ** order).withColumnRenamed("id", "gram")
                .withColumn("context", F.floor(F.col("gram") / CLASSES))
                .join(seen, "gram", "left").join(context, "context", "left").na.fill(0))
        if table is None:
            step = step.withColumns({"p": F.lit(1 / CLASSES), "q": F.lit(1 / CLASSES)})
        else:
            step = step.withColumn("shorter", F.col("gram") % CLASSES ** (order - 1)).join(table, "shorter")
        table = step.select(
            F.col("gram").alias("shorter"),
            ((F.col("a") + SMOOTHING * F.col("p")) / (F.col("all_a") + SMOOTHING)).alias("p"),
            ((F.col("r") + SMOOTHING * F.col("q")) / (F.col("all_r") + SMOOTHING)).alias("q"))
    table = table.select("shorter", F.floor(F.col("shorter") / CLASSES ** 2).alias("block"), F.log(F.col("p") / F.col("q")).cast("float").alias("ratio"))
    # Two steps, so that only arrays of numbers, not a million rows, meet in one task.
    blocks = table.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("shorter", "ratio"))).alias("rows"))
    blocks = blocks.select(F.struct("block", F.col("rows.ratio").alias("ratios")).alias("part"))
    return blocks.agg(F.sort_array(F.collect_list("part")).alias("parts")).select(F.flatten("parts.ratios").alias("ratios"))


def with_score(df: DataFrame, ratios: DataFrame) -> DataFrame:
    """Add ``score``, the mean log ratio over the grams; 0 for a text without characters."""
    df = df.withColumn("_ratios", ratios.scalar())
    total = F.aggregate("_grams", F.lit(0.0), lambda acc, g: acc + F.get("_ratios", g))
    return df.withColumn("score", F.coalesce(F.try_divide(total, F.size("_grams")), F.lit(0.0))).drop("_ratios")


def calibrated_cut(scored: DataFrame) -> DataFrame:
    """One row, ``cut``: the score that best separates ``accepted`` rows from the others.

    Scores are counted in steps of 0.01, and the cut has the smallest sum of
    both classes' error rates; it lies midway between the two neighbouring
    steps that have rows. Without rows of both classes the result has no row.
    """
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("score") * 100))).cast("int")
    bins = scored.groupBy(step.alias("bin")).agg(F.count_if("accepted").alias("a"), F.count_if(~F.col("accepted")).alias("r"))
    bins = bins.agg(F.collect_list(F.struct("bin", "a", "r")).alias("bins"), F.sum("a").alias("all_a"), F.sum("r").alias("all_r"))
    cuts = bins.where("all_a > 0 and all_r > 0").select("*", F.explode("bins.bin").alias("at"))
    below = F.aggregate(F.filter("bins", lambda b: b["bin"] < F.col("at")), F.lit(0).cast("bigint"), lambda acc, b: acc + b["a"])
    above = F.aggregate(F.filter("bins", lambda b: b["bin"] >= F.col("at")), F.lit(0).cast("bigint"), lambda acc, b: acc + b["r"])
    errors = below / F.col("all_a") + above / F.col("all_r")
    before = F.coalesce(F.array_max(F.filter("bins.bin", lambda b: b < F.col("at"))), F.col("at"))
    best = F.min(F.struct(errors.alias("errors"), ((F.col("at") + before + 1) / 200).alias("cut")))
    return cuts.agg(best.alias("best")).select("best.cut")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """Judge every row's ``url``: adds host, path, rule, verdict and score.

    The URLs that a rule decides are the labelled examples: four fifths train
    the two models and the rest, chosen by a hash of the URL, calibrates the
    cut. Every other URL is allowed if its score reaches the cut. A null or
    scheme-less URL has empty host and path, a score of 0 and no rule. Columns
    of ``pages`` with one of the added names are replaced.
    """
    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    judged = judged.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    by_rule = F.coalesce(*[F.when(F.col("rule") == rule, F.lit(verdict)) for rule, verdict in rules], F.lit(None).cast("string"))
    judged = with_grams(judged, url_address(F.col("url")))
    labelled = judged.where(F.col("rule").isNotNull()).withColumn("accepted", by_rule == "allow")
    unseen = F.pmod(F.crc32(url_address(F.col("url"))), F.lit(HELD_OUT_SHARE)) == 0
    ratios = cut_lineage(log_ratio_table(labelled.where(~unseen)))
    cut = cut_lineage(calibrated_cut(with_score(labelled.where(unseen), ratios)))
    by_model = F.when(F.col("score") >= F.coalesce(cut.scalar(), F.lit(0.0)), "allow").otherwise("block")
    return with_score(judged, ratios).withColumn("verdict", F.coalesce(by_rule, by_model)).drop("_grams")


def judged_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page with its URL's host, path, matching rule and verdict."""
    pages = read_corpus(spark, base_dir, "pages").select("page_id", "url")
    return filter_urls(pages, PAGE_RULES).select("page_id", "host", "path", "rule", "verdict", "score")

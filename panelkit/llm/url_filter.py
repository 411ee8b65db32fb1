"""URL filters: listed hosts and paths first, then a logistic regression on character n-grams.

The regression sees hashed n-grams of host and path. It is trained from a small table
of labelled addresses and applied as one SQL expression, so no Python runs on the URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LENGTHS = (3, 4, 5)
BINS = 4096
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))

# Names of invented sites of the kinds to keep out: gambling, adult, pharmacy, advert, spam and loan sites.
BLOCKED = """casino-royal online-casino best-casino-bonus vegas-casino win-big win-cash-now free-bets-today sports-bets free-bet
poker-stars free-spins betting-tips adult-video adult-chat xxx-movies adult-dating porn-tube sexy-cams
cheap-pills buy-pills-online cheap-viagra discount-pills pharma-cheap diet-pills ads-server track-ads ad-tracker
click-track ads-network popup-ads spam-links link-farm content-farm spam-blog seo-spam article-farm
payday-loans quick-loans free-download-crack warez-crack""".split()
# Names of invented ordinary sites.
ALLOWED = """city-library gardening valley compiler university recipes history-museum weather astronomy
bicycles travels the-daily stone-bridge thunder northern the-author nation-report station
open-source hospital school-district farmers-market local-radio theatre mountain-hiking language-course orchestra
chess-club parliament kitchen attention-study windows-doors tracks-and-trails free-museum-day tinshop edition.paper""".split()
# Each name is learnt in all of these forms, so that only the name can tell the two kinds apart.
FORMS = ("https://{}.com/en/120", "https://www.{}.org/de/7817.html", "http://m.{}.net/fr/43/", "https://blog.{}.example/es/2265")


def parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path of an address; both empty without a scheme."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    return F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def listed(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Verdict and rule of the longest rule that fits, or null.

    A rule is a host with a path; it fits that host and its subdomains where the path starts alike.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        own, slash, start = rule.partition("/")
        fits.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith(slash + start), F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<verdict: string, rule: string>"))


def grams(host: Column, path: Column) -> Column:
    """Bins of the character n-grams of host and path, each part marked at both ends; takes time in proportion to the length."""
    text = F.concat(F.lit("^"), host, F.lit("$"), F.translate(path, UPPER, LOWER), F.lit("$"))

    def binned(letters: Column) -> Column:
        def of_length(n: int) -> Column:
            starts = F.sequence(F.lit(0), F.greatest(F.length(text) - n, F.lit(0)))
            return F.transform(starts, lambda i: F.pmod(F.xxhash64(F.concat(*[F.coalesce(F.get(letters, i + k), F.lit("")) for k in range(n)])), F.lit(BINS)).cast("int"))

        return F.array_distinct(F.concat(*map(of_length, LENGTHS)))

    return F.get(F.transform(F.array(F.split(text, "")), binned), F.lit(0))  # so that the text is split once, not for every n-gram


def train(labelled: DataFrame, steps: int = 1500, rate: float = 10.0, ridge: float = 3e-5) -> tuple[list[float], float]:
    """Weight of each bin, and a constant, from a small table of url and blocked (0 or 1)."""
    rows = labelled.select(grams(*parts(F.col("url"))).alias("bins"), "blocked").collect()
    x, y = np.zeros((len(rows), BINS)), np.array([r.blocked for r in rows], float)
    for line, r in zip(x, rows, strict=True):
        line[r.bins] = 1 / np.sqrt(len(r.bins))
    weights, constant = np.zeros(BINS), 0.0
    for _ in range(steps):
        off = (y - 1 / (1 + np.exp(-(x @ weights + constant)))) / len(y)
        weights += rate * (off @ x - ridge * weights)
        constant += rate * off.sum()
    return weights.tolist(), float(constant)


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in table of labelled addresses."""
    return spark.createDataFrame([(form.format(name), bad) for bad, group in ((1, BLOCKED), (0, ALLOWED)) for name in group for form in FORMS], "url string, blocked int")


def judge_urls(pages: DataFrame, model: tuple[list[float], float], rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """Per row of ``pages``: page_id, host, path, the rule that fits, the regression's chance and the verdict.

    A rule decides where one fits, the regression elsewhere (block from a chance of one half). A null
    url, or one without ``://``, has an empty host and path and is allowed. Repeated rows get equal verdicts.
    """
    weights = F.array(*[F.lit(round(w, 5)) for w in model[0]])
    host, path = parts(F.col("url"))
    rows = pages.select("page_id", host.alias("host"), path.alias("path")).withColumns({"listed": listed(F.col("host"), F.col("path"), rules), "bins": grams(F.col("host"), F.col("path"))})
    total = F.aggregate("bins", F.lit(0.0), lambda s, b: s + F.get(weights, b))
    odds = F.lit(model[1]) + total / F.sqrt(F.size("bins"))
    rows = rows.withColumn("chance", F.when(F.col("host") == "", 0.0).otherwise(1 / (1 + F.exp(-odds))))
    verdict = F.coalesce("listed.verdict", F.when(F.col("chance") >= 0.5, "block").otherwise("allow"))
    return rows.select("page_id", "host", "path", F.col("listed.rule").alias("rule"), verdict.alias("verdict"), "chance")

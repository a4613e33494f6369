"""URL filter: host and path rules first, then a classifier for all other URLs.

A rule is written host/path-prefix.  It fits its host and every subdomain when
the URL's path starts with the rule's, and the longest fitting rule decides
(rules of equal length: the alphabetically first).  URLs that no rule fits are
judged by logistic regression on hashed character n-grams of host and path,
trained from a small table of labelled URLs.

A null URL, or one without ``://``, has an empty host and path; no rule fits it
and the classifier sees no n-grams.  Repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
GRAM_SIZES = (3, 4, 5)

# Made-up URLs that show what is unwanted (gambling, drugs, adult, spam and advert hosts) ...
UNWANTED_URLS = """
http://www.best-casino.example/en/slots
https://casino-royal.example/de/1204
https://online-casino.example/fr/bonus
http://win-big-casino.example/en/77
https://free-bets-today.example/en/9921
http://sportbets.example/es/odds
https://bets-and-poker.example/en/5
http://freebets.example/tips/31.html
https://www.cheap-pills-online.example/en/buy
http://pills-shop.example/de/882
https://cheap-meds.example/en/order/4
http://cheap-viagra-pills.example/fr/12
https://adult-video.example/en/1877
http://xxx-adult.example/es/4
https://www.adult-dating.example/en/join
http://adult-x-cams.example/fr/551
https://spam-links.example/en/10
http://link-farm.example/en/7745
https://seo-spam-farm.example/de/3
http://spamfarm.example/es/90210
https://ads-server.example/en/click
http://track-ads.example/fr/pixel/1
https://www.ads-tracker.example/en/4410
http://adtrack.example/de/r.html
https://payday-loans-win.example/en/apply
http://poker-win.example/en/60.html
http://blog.casino-win.example/en/2208
https://m.casino.example/de/14?page=2
https://blog.pills.example/es/3097.html
http://m.bets.example/en/640/
https://blog.adult.example/en/51
http://m.adult.example/de/7123#top
https://blog.ads.example/en/38
http://m.ads.example/fr/2960
https://m.spam.example/en/415
"""

# ... and what is ordinary.
ORDINARY_URLS = """
https://www.city-library.example/en/opening-hours
http://blog.gardening.example/en/1204
https://news.example/de/politik/882
http://www.recipes.example/fr/soupe.html
https://m.weather.example/es/7
https://blog.thornton.example/en/9921
http://science-today.example/en/articles/31
https://www.museum.example/fr/12/
http://m.trains.example/de/3310?page=2
https://history.example/es/siglo/19
http://anderson.example/en/4
https://blog.heathrow.example/en/77.html
http://www.university.example/en/courses
https://docs.software.example/en/latest/install
http://theatre.example/en/1877/
https://m.thinking.example/fr/551
http://forum.cycling.example/de/90210
https://www.hospital.example/es/10
http://blog.stations.example/en/7745
https://nation.example/fr/3
http://www.others.example/en/4410
https://travel.example/de/reisen/60
http://m.there.example/en/5.html
https://www.health-advice.example/en/sleep
http://charity.example/en/donate
https://music-school.example/fr/lecons
http://that-town.example/en/18
https://www.farmers-market.example/en/stalls
http://blog.winter-sports.example/de/21
https://adviser.example/en/pensions/8
https://northern-rail.example/en/4471
http://m.other-news.example/en/2210/
https://blog.nation.example/en/15980?page=2
http://station.example/es/902.html
https://www.thornhill.example/de/33017
http://blog.the-orchard.example/en/6120#top
https://m.weather.example/en/28114
http://rotherham.example/fr/7
https://www.heathland.example/en/44205/
http://blog.lathe-work.example/de/1189.html
https://m.athens-guide.example/es/3054
http://thistle.example/en/20977?utm_source=feed
https://blog.institution.example/fr/418
http://www.weather-history.example/en/9031.html
https://m.another-garden.example/de/27/
http://breathing.example/en/5063#top
https://edition.example/es/11822
http://m.leather-craft.example/en/746?utm_source=feed
https://blog.earth-science.example/en/39410.html
http://www.brothers-bakery.example/fr/2875/
https://tradition.example/en/618
http://blog.mathematics.example/de/14302
https://m.anthology.example/en/8259?page=2
http://www.stone-thatching.example/es/73
https://rehearsal.example/en/30644/
http://m.onion-soup.example/fr/1907#top
https://blog.theory.example/en/452
http://www.motion-study.example/en/21736
https://healthy-kitchen.example/de/5318.html
http://blog.north-shore.example/es/960?page=2
"""


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def match_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule that fits, or null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    ordered = sorted(rules, key=lambda r: (-len(r), r))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in ordered), F.lit(None).cast("string"))


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by which of the two they are from."""
    def of(text: Column, mark: str) -> list[Column]:
        text = F.concat(F.lit("^"), F.regexp_replace(text, "[0-9]+", "0"), F.lit("$"))
        return [F.when(F.length(text) >= n, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(1))),
            lambda i, n=n: F.concat(F.lit(mark), F.substring(text, i, F.lit(n))))).otherwise(F.array().cast("array<string>"))
            for n in GRAM_SIZES]

    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.concat(*of(host, "h"), *of(path, "p")))


def example_urls(spark: SparkSession) -> DataFrame:
    """The small labelled table: url, label (1: unwanted)."""
    rows = [(u, 1.0) for u in UNWANTED_URLS.split()] + [(u, 0.0) for u in ORDINARY_URLS.split()]
    return spark.createDataFrame(rows, "url string, label double")


def fit(labelled: DataFrame) -> PipelineModel:
    """Train on (url, label) rows, label 1 for unwanted URLs."""
    hashing = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="__url_grams", outputCol="__url_features")
    model = LogisticRegression(regParam=0.0005, maxIter=40, featuresCol="__url_features", labelCol="label", predictionCol="__url_prediction",
                               probabilityCol="__url_probability", rawPredictionCol="__url_raw")
    rows = labelled.select("label", ngrams(*split_url(F.col("url"))).alias("__url_grams")).coalesce(1)
    return PipelineModel([hashing, model.fit(hashing.transform(rows))])


def judge(pages: DataFrame, allow: list[str], block: list[str], model: PipelineModel, url: str = "url",
          threshold: float = 0.5) -> DataFrame:
    """``pages`` with host, path, rule, ``unwanted`` (the classifier's probability) and verdict.

    Columns of these names are replaced."""
    host, path = split_url(F.col(url))
    out = pages.withColumns({"host": host, "path": path})
    out = out.withColumns({"rule": match_rule(F.col("host"), F.col("path"), allow + block),
                           "__url_grams": ngrams(F.col("host"), F.col("path"))})
    out = model.transform(out).withColumn("unwanted", vector_to_array("__url_probability")[1])
    verdict = (F.when(F.col("rule").isin(block), "block").when(F.col("rule").isin(allow), "allow")
               .when(F.col("unwanted") >= threshold, "block").otherwise("allow"))
    return out.withColumn("verdict", verdict).drop("__url_grams", "__url_features", "__url_raw", "__url_probability", "__url_prediction")

"""URL filter: host and path rules first, a classifier for the rest.

The classifier is a logistic regression on hashed character n-grams of host
and path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

import random
from string import ascii_lowercase

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.sources.tables import read_table

# Rule (host and path beginning) and verdict.
RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

# Words of unwanted sites and pages, and of ordinary ones.  The training table is made up from them and
# from invented names, which stand for the many hosts that say nothing.
UNWANTED = """casino poker slots roulette jackpot lottery betting free-bets sportsbet bet365 bookmaker gambling
porn porno xxx sex sexy adult nude naked escort camgirls livecams hentai milf onlyfans hookup erotic fetish
viagra cialis cheap-pills pharma-deals steroids weight-loss-pills payday-loans fast-cash quick-loan get-rich
replica-watches fake-designer warez torrent piratebay crack keygen serial-keys cracked-apk spam link-farm
seo-boost buy-followers free-gift win-prize free-iphone claim-reward ads-server click-track popunder""".split()
ORDINARY = """news daily times post herald journal weekly press radio television weather climate library archive museum
gallery theatre music film books poetry history science physics chemistry biology medicine hospital health pharmacy
school college university academy research institute students teachers learning course recipes kitchen cooking garden
travel hotel railway airport city village council government parliament court law police bank insurance market shop
store fashion furniture cars bicycle football tennis olympics running chess games puzzle software github code developer
cloud data security network hardware adobe design photo camera video maps wiki encyclopedia dictionary language forum
blog support help docs download account about contact events jobs careers family children pets nature forest ocean
energy solar engineering architecture construction farming charity church community""".split()
ENDINGS = ("com", "org", "net", "io", "co.uk", "de", "fr", "es", "info", "edu", "gov", "example.com", "example.org",
           "example.net")
HOSTS = ("{}.{}", "www.{}.{}", "blog.{}.{}", "m.{}.{}", "{}.example.{}", "the{}.{}", "my{}.{}", "{}online.{}", "{}hub.{}")
PATHS = ("", "/", "/en/{n}", "/{w}", "/{w}/{n}.html", "/{n}/{w}-{v}", "/articles/{v}/{w}/", "/index.php", "/de/{n}/")


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty if there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule whose host is this one or a parent domain and whose path begins this one, or null.

    A struct of ``rule`` and ``verdict``.
    """
    fits = None
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, slash, start = rule.partition("/")
        here = F.concat(F.lit("."), host).endswith("." + domain) & path.startswith(slash + start)
        found = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits = F.when(here, found) if fits is None else fits.when(here, found)
    return fits if fits is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def invented_name(rng: random.Random) -> str:
    """A name without meaning: syllables, or any letters."""
    if rng.random() < 0.3:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 10)))
    begins, middles, ends = "b c ch d f g h k l m n p r s sh st t th tr v w".split(), "aeiou", ["", "", *"lnrstd", "nd", "th"]
    return "".join(rng.choice(begins) + rng.choice([rng.choice(middles), "", *middles]) + rng.choice(ends)
                   for _ in range(rng.randint(1, 4)))


def labelled_urls(spark: SparkSession, forms: int = 24) -> DataFrame:
    """The training table: ``host``, ``path`` and ``label`` (1: unwanted), the same rows on every run.

    Unwanted words stand in hosts, alone or beside other words, and in paths
    on ordinary hosts.
    """
    rng, rows = random.Random(7), []

    def ordinary() -> str:
        return rng.choice([rng.choice(ORDINARY), invented_name(rng)])

    def host(word: str) -> str:
        word = rng.choice([word, word, word + ordinary(), f"{ordinary()}-{word}", f"{word}-{ordinary()}"])
        return rng.choice(HOSTS).format(word, rng.choice(ENDINGS))

    def path(word: str, forms=PATHS) -> str:
        return rng.choice(forms).format(w=word, v=ordinary(), n=rng.randrange(1000))

    for word in UNWANTED:
        rows += [(host(word), path(rng.choice([word, ordinary()])), 1.0) for _ in range(forms)]
        rows += [(host(ordinary()), path(word, [p for p in PATHS if "{w}" in p]), 1.0) for _ in range(forms // 2)]
    for word in [*ORDINARY, *(invented_name(rng) for _ in range(8 * len(ORDINARY)))]:
        rows += [(host(word), path(ordinary()), 0.0) for _ in range(forms // 6)]
    return spark.createDataFrame(rows, "host string, path string, label double").coalesce(1)


def fit_url_classifier(labelled: DataFrame, buckets: int = 1 << 14) -> PipelineModel:
    """Fit on rows of ``host``, ``path`` and ``label``."""
    stages, vectors = [], []
    for part in ("host", "path"):
        stages.append(RegexTokenizer(inputCol=part, outputCol=f"{part}_letters", pattern="(?s).", gaps=False))
        for n in (3, 4):
            stages += [NGram(n=n, inputCol=f"{part}_letters", outputCol=f"{part}_{n}"),
                       HashingTF(numFeatures=buckets, binary=True, inputCol=f"{part}_{n}", outputCol=f"{part}_v{n}")]
            vectors.append(f"{part}_v{n}")
    stages += [VectorAssembler(inputCols=vectors, outputCol="features"),
               LogisticRegression(regParam=0.01, maxIter=50)]
    return Pipeline(stages=stages).fit(labelled)


def filter_urls(pages: DataFrame, classifier: PipelineModel, rules=RULES) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``page_id, url``; every row stays.

    A null URL, or one without ``://``, has an empty host and path and is
    judged by the classifier like any other that no rule fits.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = classifier.transform(parts).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    learned = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return judged.select("page_id", "url", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", learned).alias("verdict"))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(read_table(spark, data_dir, "pages"), fit_url_classifier(labelled_urls(spark))).drop("url")

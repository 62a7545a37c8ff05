"""URL filter: host and path rules first, then a learned score.

An explicit rule names a host and the start of a path; it holds for the host and its subdomains,
and the longest fitting rule decides. URLs without a rule are judged by logistic regression on
hashed character n-grams of host and path, fitted on the small labelled table below.

A null URL, or one without ``://``, has an empty host and path; no rule fits it, and it is allowed.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcast.llm.expressions import ascii_lower
from cellcast.sources.tables import read_table

# Rule (host and start of the path) and its verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

NGRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 15

# Ordinary pages are far more common than the labelled table has them, so each counts as several.
# The threshold takes that weight back: a URL is blocked when the evidence is for it.
ALLOWED_WEIGHT = 4.0
BLOCK_FROM = 1 / (1 + ALLOWED_WEIGHT)

# Labelled URLs, all invented: pages that sell, bait or track, and ordinary pages.
BLOCKED = """
casino-royal.example/play best-casino.example/bonus online-casino.example/en/1 slots-win.example/spin
win-big-jackpot.example/claim poker-bets.example/table sports-bets.example/odds free-spins.example/go
bet-now.example/live lucky-bingo.example/free cheap-meds.example/buy pills-online.example/order
cheap-viagra.example/shop diet-pills.example/offer pharmacy-discount.example/pills buy-pills.example/en/7
adult-videos.example/watch adult-cams.example/live xxx-tube.example/video hot-singles.example/chat
porn-free.example/clips sex-dating.example/join adult-x-zone.example/enter spam-links.example/page
link-farm.example/list seo-spam.example/backlinks content-farm.example/en/55 spamfarm.example/out
ads-server.example/click ad-track.example/pixel click-track.example/redirect ads-network.example/banner
tracker-ads.example/count popup-ads.example/win free-iphone.example/claim free-gift-cards.example/prize
cheap-loans.example/apply payday-loan.example/cash crypto-doubler.example/invest get-rich-fast.example/now
cheap-replica-watches.example/sale free-download-crack.example/keygen warez-cracks.example/serial
"""
ALLOWED = """
news.harbor.example/en/2024/story www.citylibrary.example/en/opening-hours docs.compiler.example/guide/install
blog.gardening.example/en/853 www.university.example/research/physics wiki.history.example/en/rome
www.museum.example/fr/collection m.weather.example/en/today forum.woodwork.example/thread/120
www.townhall.example/de/service/12 science.journal.example/article/44 blog.travelnotes.example/es/533
recipes.kitchen.example/en/soup.html www.railway.example/timetable maps.region.example/north
www.school.example/en/474.html blog.astronomy.example/en/960 help.editor.example/en/shortcuts
music.archive.example/album/9 www.theatre.example/programme/march code.library.example/project/readme
www.hospital.example/en/visitors blog.mountains.example/de/925 www.bookshop.example/en/authors
en.encyclopedia.example/article/tree www.radio.example/podcast/8 www.observatory.example/images
m.cinema.example/en/25 data.statistics.example/table/3 www.botanic.example/fr/825 www.orchestra.example/en/471
www.chess.example/en/openings blog.hiking.example/en/676 www.farmers.example/market news.island.example/en/685
www.harvest.example/en/771 www.thermal.example/es/60 notes.painter.example/en/334 www.teacher.example/en/148.html
static.museum.example/page/1 www.tradition.example/en/453 www.other.example/en/20 blog.nation.example/en/323.html
www.ribbon.example/en/17 blog.stone.example/es/575 www.thread.example/fr/414 m.anchor.example/en/9
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; both empty where there is none."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    filled = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(filled, parts, 1)), F.regexp_extract(filled, parts, 2)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, start = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(f"/{start}"))
        found = F.when(fits, rule).otherwise(found)
    return found


def ngrams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, marked by where they come from. Digits count as equal."""
    def of(text: Column, mark: str, size: int) -> Column:
        return F.when(F.length(text) >= size, F.transform(
            F.sequence(F.lit(1), F.greatest(F.length(text) - (size - 1), F.lit(1))),
            lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))).otherwise(F.array().cast("array<string>"))

    plain = [(F.regexp_replace(text, "[0-9]", "0"), mark) for text, mark in ((host, "h"), (path, "p"))]
    return F.concat(*[of(text, mark, size) for text, mark in plain for size in NGRAM_SIZES])


def features(urls: DataFrame) -> DataFrame:
    """Adds the hashed n-grams of the columns ``host`` and ``path`` as ``features``."""
    hashed = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=BUCKETS, binary=True)
    return hashed.transform(urls.withColumn("ngrams", ngrams(F.col("host"), F.col("path"))))


def labelled_urls(spark: SparkSession) -> DataFrame:
    rows = [(f"http://{url}", label) for urls, label in ((BLOCKED, 1.0), (ALLOWED, 0.0)) for url in urls.split()]
    table = F.from_json(F.lit("[" + ",".join(f'{{"url":"{u}","label":{y}}}' for u, y in rows) + "]"),
                        "array<struct<url:string,label:double>>")
    host, path = host_and_path(F.col("url"))
    return spark.range(1).select(F.inline(table)).select("label", host.alias("host"), path.alias("path"))


def fit(labelled: DataFrame) -> LogisticRegressionModel:
    """Fits the score on rows with ``host``, ``path`` and ``label`` (1 for block)."""
    weighted = labelled.withColumn("weight", F.when(F.col("label") == 0, ALLOWED_WEIGHT).otherwise(1.0))
    return LogisticRegression(regParam=0.01, maxIter=60, weightCol="weight").fit(features(weighted))


def judge(urls: DataFrame, model: LogisticRegressionModel, rules: dict[str, str] = RULES) -> DataFrame:
    """Adds ``rule``, ``score`` (how likely the page is unwanted) and ``verdict`` to rows with
    ``host`` and ``path``."""
    host, path = F.col("host"), F.col("path")
    rule = fitting_rule(host, path, rules)
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    scored = model.transform(features(urls)).withColumn("rule", rule)
    score = F.when(host == "", 0.0).otherwise(F.get(vector_to_array("probability"), F.lit(1)))
    learned = F.when(score >= BLOCK_FROM, "block").otherwise("allow")
    return (scored.withColumn("score", score)
            .withColumn("verdict", F.coalesce(F.element_at(verdicts, F.col("rule")), learned))
            .drop("ngrams", "features", "rawPrediction", "probability", "prediction"))


def url_filter_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, rule and verdict of every page's URL."""
    host, path = host_and_path(F.col("url"))
    pages = read_table(spark, base_dir, "pages").select("page_id", host.alias("host"), path.alias("path"))
    return judge(pages, fit(labelled_urls(spark))).select("page_id", "host", "path", "rule", "verdict", "score")

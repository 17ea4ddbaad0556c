"""URL verdicts: explicit rules first, then a logistic regression on hashed character n-grams.

Everything runs as DataFrame expressions and JVM-side model code, one row at a time, so a crawl of
any size is judged in a single pass without a shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = 1 << 16
_SIZES = (3, 4, 5)

# Made-up addresses that show what unwanted sites call themselves, and what ordinary ones do.
BLOCKED_URLS = """
casino-royal.example.com/en/12 best-casino.example.org/play online-casino.example.net/bonus win-big-casino.example.com/
lucky-slots.example.org/en/77 mega-slots.example.net/spin poker-win.example.com/de/3 free-poker.example.org/table
sure-win.example.net/en/5 jackpot-win.example.org/fr/8 free-spins.example.com/en/40 sport-bets.example.net/odds
best-bets.example.org/en/31 live-bets.example.com/es/9 betting-tips.example.net/free
bets-online.example.com/en/21 bets.example.net/odds football-bets.example.org/de/8 cheap-meds.example.org/buy
cheap-viagra.example.com/en/6 discount-pills.example.net/order diet-pills.example.org/en/15 pills-online.example.com/fr/2
pharmacy-cheap.example.net/pills buy-pills.example.com/de/71 adult-cams.example.org/live adult-videos.example.com/en/19
adult-dating.example.net/join hot-adult.example.org/x xxx-movies.example.com/en/4 x-rated.example.net/es/64
porn-tube.example.org/watch sex-chat.example.com/en/90 ads-server.example.net/click banner-ads.example.org/en/22
ads-network.example.com/serve popup-ads.example.net/fr/7 click-track.example.org/redirect user-track.example.com/pixel
track-clicks.example.net/en/58 ad-tracker.example.org/t spam-mail.example.com/en/33 spam-links.example.net/de/14
link-farm.example.org/en/45 content-farm.example.com/seo click-farm.example.net/es/27 seo-spam.example.org/links
free-money.example.com/now free-gifts.example.net/claim free-prizes.example.org/en/88 quick-loans.example.com/apply
payday-loans.example.net/en/10 replica-watches.example.org/buy crack-keys.example.com/download warez.example.net/files
"""
ALLOWED_URLS = """
news.example.com/en/12 daily-herald.example.org/politics city-council.example.net/minutes weather.example.com/
university.example.org/en/77 physics-notes.example.net/lecture library.example.com/de/3 museum.example.org/visit
recipes.example.net/en/5 gardening.example.org/fr/8 bakery.example.com/en/40 travel-diary.example.net/lisbon
football-club.example.org/en/31 chess.example.com/es/9 hiking-routes.example.net/alps bookshop.example.org/order
hospital.example.com/en/6 dentist.example.net/appointments nutrition.example.org/en/15 science-weekly.example.com/fr/2
history-forum.example.net/thread railway.example.com/de/71 theatre.example.org/programme film-reviews.example.com/en/19
music-school.example.net/join photography.example.org/gallery poetry.example.com/en/4 architecture.example.net/es/64
software-docs.example.org/install open-data.example.com/en/90 maps.example.net/search astronomy.example.org/en/22
parliament.example.com/debates translation.example.net/fr/7 encyclopedia.example.org/article statistics.example.com/tables
geology.example.net/en/58 birds.example.org/t letters.example.com/en/33 farmers-market.example.net/de/14
orchard.example.org/en/45 woodworking.example.com/plans sailing.example.net/es/27 linguistics.example.org/links
charity.example.com/now kindergarten.example.net/parents volunteers.example.org/en/88 savings-bank.example.com/apply
post-office.example.net/en/10 clockmaker.example.org/repair keyboards.example.com/download archive.example.net/files
blog.thornton.example.com/en/853 www.northerly.example.org/fr/414 m.heather.example.net/en/25 blog.southend.example.net/en/960
there.example.com/es/978 www.ternary.example.org/en/471 m.brother.example.com/en/474 nation.example.net/es/533
blog.lantern.example.org/de/612 www.weathering.example.com/en/328 theories.example.net/en/455 m.gathered.example.org/fr/65
"""


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty when it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def grams(host: Column, path: Column) -> Column:
    """Character n-grams of host and path, each marked with the part it comes from."""

    def of(mark: str, text: Column, size: int) -> Column:
        text = F.concat(F.lit("."), text, F.lit("."))
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(starts, lambda i: F.concat(F.lit(mark), F.substring(text, i, F.lit(size))))

    return F.concat(*[of("h", host, n) for n in _SIZES], of("p", F.lower(path), _SIZES[0]))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The built-in training table: (url, label), label 1 for addresses to block."""
    parts = [
        spark.range(1).select(
            F.explode(F.split(F.lit(" ".join(text.split())), " ")).alias("address"), F.lit(label).alias("label")
        )
        for text, label in ((BLOCKED_URLS, 1.0), (ALLOWED_URLS, 0.0))
    ]
    return parts[0].unionByName(parts[1]).select(F.concat(F.lit("https://"), "address").alias("url"), "label")


def fit_url_model(labelled: DataFrame, url_column: str = "url", label_column: str = "label") -> PipelineModel:
    """Train on a small table of URLs with label 1 (block) or 0 (allow); rows without a label are left out."""
    host, path = host_and_path(F.col(url_column))
    rows = labelled.filter(F.col(label_column).isNotNull()).select(
        F.col(label_column).cast("double").alias("label"), grams(host, path).alias("_grams")
    )
    hashing = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_grams", outputCol="_features")
    regression = LogisticRegression(featuresCol="_features", regParam=0.01, standardization=False)
    return PipelineModel([hashing, regression.fit(hashing.transform(rows))])


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict; both null when none does.

    A rule such as ``("block", "example.net/en/")`` fits the host and its subdomains where the path
    starts with the rule's path.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        name, slash, rest = rule.partition("/")
        here = (host == name) | F.endswith(host, F.lit("." + name))
        fits.append((here & F.startswith(path, F.lit(slash + rest)), rule, verdict))

    def first(values: list[tuple[Column, str]]) -> Column:
        none = F.lit(None).cast("string")
        return reduce(lambda rest, v: F.when(v[0], F.lit(v[1])).otherwise(rest), reversed(values), none)

    return first([(c, r) for c, r, _ in fits]), first([(c, v) for c, _, v in fits])


def judge_urls(
    pages: DataFrame,
    model: PipelineModel,
    rules: Sequence[tuple[str, str]] = (),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """One row per page: the id column, ``host``, ``path``, ``rule`` (null if none fits), ``verdict``
    (``block`` or ``allow``) and ``blocked_probability`` by the model.

    A null URL or one without ``://`` has an empty host and path and is left to the model.  Rows are
    judged one by one, repeated ones alike; other columns are ignored.
    """
    host, path = host_and_path(F.col(url_column))
    rows = pages.select(F.col(id_column).alias("_id"), host.alias("host"), path.alias("path"))
    scored = model.transform(rows.withColumn("_grams", grams(F.col("host"), F.col("path"))))
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    by_model = F.when(F.col("prediction") == 1.0, F.lit("block")).otherwise(F.lit("allow"))
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        F.col("_id").alias(id_column),
        "host",
        "path",
        rule.alias("rule"),
        F.coalesce(verdict, by_model).alias("verdict"),
        vector_to_array("probability")[1].alias("blocked_probability"),
    )

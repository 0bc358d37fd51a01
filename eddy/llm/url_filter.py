"""URL filters: host and path rules, and a classifier for the URLs that no rule decides.

The classifier is a logistic regression on hashed character n-grams of host and path, learned
from a small table of labelled URLs.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eddy.llm.inputs import read_corpus_table

#: Rules of the page filter: host and path, and what happens to the pages below them.
PAGE_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]

#: Words that hosts and paths of unwanted and of ordinary sites are made of, by kind of site.  The
#: labelled table combines them into invented URLs.
UNWANTED = {
    "gambling": "casino bet bets betting bookmaker poker slots slot-machine jackpot lottery lotto roulette blackjack gamble gambling bingo wager sportsbet",
    "drugs": "pills pill-store pharma pharmacy-cheap viagra cialis steroids no-prescription weight-loss-pills diet-pills painkillers cheap-meds",
    "advertising": "ads adserver adclick ad-network ad-banner banner-ads popups popunder tracker tracking track-pixel clickbait affiliate doubleclick",
    "spam": "spam spammer spambot bulk-mail mass-mailing link-farm linkfarm backlinks buy-links seo-boost buy-followers fake-likes autoblog doorway-pages",
    "adult": "adult adult-cams sex sexy sexcam xxx xxx-videos porn porno porntube nude nudes erotic escort escorts camgirls hookup",
    "loans and fraud": "payday-loans fast-loans quick-cash easy-money get-rich rich-quick crypto-double bitcoin-doubler forex-profit win-prizes free-prize giveaway scam phishing",
    "counterfeits": "replica replica-watches fake-watches fake-rolex cheap-handbags counterfeit fake-passport fake-diploma",
    "piracy and malware": "warez cracks cracked keygen serial-keys torrent torrents pirated free-downloads malware spyware trojan botnet hacktool",
}
ORDINARY = {
    "news": "news news-today newspaper daily-herald gazette journal press weather forecast radio television magazine editorial reports",
    "learning": "library university college school teachers students dictionary encyclopedia history science mathematics physics astronomy biology chemistry language-course lectures adult-education translation research letters literature philosophy",
    "public life": "cityhall council ministry parliament government hospital clinic pharmacist health railway station airport police firebrigade elections statistics national-park post-office",
    "leisure": "football-club tennis chess swimming cycling hiking travel travel-notes holidays hotel camping gardening flowers photo-album photography painting theatre cinema concerts music-archive orchestra museum gallery",
    "home": "recipes cooking kitchen bakery restaurant farm farmers-market vineyard furniture carpenter plumbing architecture building bookshop clothing shoes watches toys bicycles",
    "technology": "software computers programming database documentation manual forum wiki download-page open-source engineering electronics robotics maps satellite network",
    "people": "family village-life church community charity volunteers neighbours parents children diary thoughts stories poems weather-blog association foundation",
}
#: The least score that blocks.  From it on, of words kept out of training, about one ordinary word in
#: 40 and hardly any invented name is blocked.
LEAST_SCORE = 0.6


def invented_names(count: int, seed: int = 7) -> list[str]:
    """Names without a meaning, such as ``lomira``."""
    draw = random.Random(seed)
    return ["".join(draw.choice("bcdfghjklmnprstvwz") + draw.choice("aeiou") + draw.choice(["", "", *"lnrst"]) for _ in range(draw.choice((2, 3, 3, 4)))) for _ in range(count)]


def labelled_urls(spark: SparkSession, unwanted: Iterable[str] = UNWANTED.values(), ordinary: Iterable[str] = ORDINARY.values()) -> DataFrame:
    """The small labelled table: ``url`` and ``label`` (1: block), from lines of words.

    Each word stands alone and next to invented names.  Names alone are ordinary, so a host is
    not blocked for being unknown.
    """
    shapes = ["https://{0}.example/", "http://www.{0}-{1}.example/en/17.html", "https://m.{1}-{0}.example/de/", "https://site.example/{0}/page"]
    words = [(w, label) for label, lines in ((1.0, unwanted), (0.0, ordinary)) for line in lines for w in line.split()]
    names = invented_names(3 * len(words))
    rows = [(shape.format(w, names[i]), label) for i, (w, label) in enumerate(words) for shape in shapes]
    rows += [(shapes[i % 3].format(*names[i : i + 2]), 0.0) for i in range(len(words), len(names) - 1)]
    return spark.createDataFrame(rows, "url string, label double")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What stands between the host and the first ``?`` or ``#``; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def ngram_terms(host: Column, path: Column, size: int = 4) -> Column:
    """The character n-grams of host and path, marked with where they come from."""
    grams = lambda text, mark: F.transform(
        F.regexp_extract_all(F.concat(F.lit("^"), text, F.lit("$")), F.lit(f"(?s)(?=(.{{{size}}}))"), 1),
        lambda gram: F.concat(F.lit(mark), gram),
    )
    return F.concat(grams(host, "host "), grams(F.regexp_replace(path, "[0-9]+", "0"), "path "))


def fit_url_classifier(labelled: DataFrame, buckets: int = 1 << 18) -> PipelineModel:
    """The classifier for ``url`` and ``label`` (0 or 1); rows without a label are left out."""
    rows = labelled.where("label is not null").select(ngram_terms(url_host(F.col("url")), url_path(F.col("url"))).alias("terms"), "label")
    hashed = HashingTF(numFeatures=buckets, binary=True, inputCol="terms", outputCol="features")
    regression = LogisticRegression(regParam=0.002, maxIter=50, probabilityCol="chance")
    return Pipeline(stages=[hashed, regression]).fit(rows.coalesce(1))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """A struct of the longest rule that fits and its verdict; null when none fits.

    ``a.org/x`` fits the host ``a.org`` and its subdomains where the path starts with ``/x``.
    """
    found = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        domain, _, below = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + below)
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<rule:string,verdict:string>")


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], classifier: PipelineModel, least_score: float = LEAST_SCORE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` of every page.

    A rule decides first.  Otherwise the classifier blocks from ``least_score`` on.  Null URLs and URLs without ``://`` have an
    empty host and path and are judged on those.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    scored = classifier.transform(parts.withColumn("terms", ngram_terms(F.col("host"), F.col("path"))))
    judged = scored.select(
        "page_id", "host", "path", matching_rule(F.col("host"), F.col("path"), rules).alias("r"),
        vector_to_array("chance")[1].alias("block_score"),
    )
    learned = F.when(F.col("block_score") >= least_score, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "r.rule", F.coalesce("r.verdict", learned).alias("verdict"), "block_score")


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be fetched, by rule or classifier."""
    return judge_urls(read_corpus_table(spark, tables_dir, "pages"), PAGE_RULES, fit_url_classifier(labelled_urls(spark)))

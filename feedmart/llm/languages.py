"""Language of web pages from several kinds of evidence, combined by Bayes' rule.

- What the words and letters of a page say, by a naive Bayes model of texts with a known language.
- What the page declares in its markup, and the last part of its host's name. How far either can be
  trusted is measured: both count by how often they occur with the language that the texts show.
- What the other pages of its host are written in. Few pages say little about a host, so a host's shares are smoothed
  towards those of its domain, and a domain's towards those of all pages.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.session import run_dir, saved

# Labelled texts used per language, chosen by hash.
SAMPLE = 2_000
FEATURES = 1 << 15
# Weight of the prior of the next level, in pages.
HOST_STRENGTH, DOMAIN_STRENGTH = 5.0, 20.0
# One word's evidence overstates itself, as words of a text depend on each other.
TEXT_TRUST = 0.3

LETTERS = re.compile(r"[^\W\d_]+")
# What never closes runs to the end of the page.
MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\Z)|<!--.*?(?:-->|\Z)|<[a-z/!?][^>]*+(?:>|\Z)|&#?\w++;")


def _buckets(text: str) -> np.ndarray:
    """Feature numbers of a text: its words, and their endings."""
    found = [w for w in LETTERS.findall(text.lower())]
    keys = found + [f"{w[-3:]}$" for w in found]
    return pd.util.hash_array(np.array(keys, dtype=object), categorize=True) % FEATURES if keys else np.zeros(0, np.uint64)


def learn_texts(texts: DataFrame, text: str, language: str, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of every feature in each.

    Uses at most ``sample`` texts of each language, those with the smallest hashes. Rows without
    text or language are left out.
    """
    rows = texts.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    share = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    counts = rows.groupBy("language").count()
    bounded = rows.join(F.broadcast(counts), "language").where(share < F.lit(1 << 20) * sample / F.col("count"))

    @F.pandas_udf("array<int>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _buckets(t).astype(np.int32))

    found = bounded.select("language", F.explode(features("text")).alias("feature")).groupBy("language", "feature").count().toPandas()
    names = sorted(found["language"].unique())
    table = np.full((len(names), FEATURES), 0.5)
    table[[names.index(x) for x in found["language"]], found["feature"].to_numpy()] += found["count"].to_numpy()
    return names, np.log(table / table.sum(axis=1, keepdims=True))


def host_of(url: Column) -> Column:
    """The host's name in lower case, or null."""
    host = F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def declared_language(page: Column) -> Column:
    """The language that the page's first tag with ``lang`` declares, without region, or null."""
    found = F.lower(F.regexp_extract(page, r"""(?i)<(?:html|body)\b[^<>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})""", 1))
    return F.when(found != "", found)


def _pages(names: list[str]) -> Column:
    """How many pages of a group are in each language."""
    return F.array(*(F.sum(F.get("likely", F.lit(k))) for k in range(len(names))))


def _others(pages: str, above: Column, strength: float) -> Column:
    """Shares of each language in a group without the page at hand, with ``strength`` pages of ``above`` added.

    The page's own text is evidence already. Without a group, the shares are those of ``above``.
    """
    left = F.zip_with(pages, "likely", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    total = F.aggregate(left, F.lit(strength), lambda a, n: a + n)
    return F.coalesce(F.zip_with(left, above, lambda n, share: (n + strength * share) / total), above)


def identify_languages(
    pages: DataFrame, model: tuple[list[str], np.ndarray], id: str = "page_id", url: str = "url", page: str = "html"
) -> DataFrame:
    """The most probable language of every page.

    ``model`` comes from ``learn_texts``. Returns for each row: its id, ``language``, ``probability``,
    the language by the text alone (``text_language``) and the one declared (``declared``). Missing
    evidence says nothing: a page without text is judged by its markup and host, one without a host
    by all pages. Without any language in the model, all results are null.
    """
    names, likelihood = model
    folder = run_dir(pages.sparkSession, "languages")
    rows = pages.select(F.col(id).alias("id"), F.col(url).cast("string").alias("url"), F.col(page).cast("string").alias("page"))
    if not names:
        unknown = F.lit(None).cast("string")
        return rows.select(F.col("id").alias(id), unknown.alias("language"), F.lit(None).cast("double").alias("probability"), unknown.alias("text_language"), declared_language(F.col("page")).alias("declared"))

    @F.pandas_udf("array<double>")
    def text_evidence(pages: pd.Series) -> pd.Series:
        def one(source: str | None) -> np.ndarray:
            bucket, times = np.unique(_buckets(MARKUP.sub(" ", source or "")), return_counts=True)
            score = TEXT_TRUST * likelihood[:, bucket.astype(np.int64)] @ times
            return score - score.max()

        return pages.map(one)

    host = host_of(F.col("url"))
    seen = rows.select(
        "id", text_evidence("page").alias("text"), declared_language(F.col("page")).alias("declared"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"),
    )
    seen = seen.withColumn("odds", F.transform("text", lambda x: F.exp(x)))
    total = F.aggregate("odds", F.lit(0.0), lambda a, x: a + x)
    seen = saved(seen.withColumn("likely", F.transform("odds", lambda x: x / total)).drop("odds"), folder, "seen")

    every = seen.agg(_pages(names)).first()[0]
    pages_seen = sum(x or 0.0 for x in every) or 1.0
    base = [((x or 0.0) + 1) / (pages_seen + len(names)) for x in every]
    level = F.array(*map(F.lit, base))

    domains = seen.where("domain is not null").groupBy("domain").agg(_pages(names).alias("of_domain"))
    hosts = seen.where("host is not null").groupBy("host", "domain").agg(_pages(names).alias("of_host"))
    hosts = saved(hosts.join(domains, "domain").select("host", "of_host", "of_domain"), folder, "hosts")
    joined = seen.join(hosts, "host", "left").withColumn("prior", _others("of_domain", level, DOMAIN_STRENGTH))
    joined = joined.withColumn("prior", _others("of_host", F.col("prior"), HOST_STRENGTH))
    for sign in ("declared", "suffix"):
        # How much likelier a language makes this sign than all pages do.
        signs = seen.where(F.col(sign).isNotNull()).groupBy(sign).agg(_pages(names).alias(f"of_{sign}"))
        joined = joined.join(saved(signs, folder, sign), sign, "left").withColumn(f"by_{sign}", _others(f"of_{sign}", level, 1.0))

    def evidence(k: int) -> Column:
        part = lambda name: F.log(F.greatest(F.get(name, F.lit(k)), F.lit(1e-12)))
        return F.get("text", F.lit(k)) + part("prior") + part("by_declared") + part("by_suffix") - 2 * math.log(base[k])

    scored = joined.withColumn("score", F.array(*(evidence(k) for k in range(len(names)))))
    top = F.array_max("score")
    labels = F.array(*map(F.lit, names))
    chance = 1 / F.aggregate("score", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    best = lambda scores: F.get(labels, (F.array_position(scores, F.array_max(scores)) - 1).cast("int"))
    return scored.select(
        F.col("id").alias(id), best(F.col("score")).alias("language"), chance.alias("probability"), best(F.col("text")).alias("text_language"), "declared"
    )

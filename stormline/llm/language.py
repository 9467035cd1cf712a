"""Identify a text's language from all the evidence about it.

The text's letter trigrams give each language a likelihood.  Bayes' rule joins it
with what the markup declares, the country suffix of the address, and a prior of the
host: the languages of its other texts, smoothed towards its domain's and all
texts' languages, so that a host seen once hardly counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..session import ship_package
from .common import settled, table

#: Codes for no or several languages.
NO_LANGUAGE = ("mis", "mul", "und", "zxx")
#: Country suffixes of addresses and the language they suggest.
SUFFIXES = {"de": "de", "at": "de", "li": "de", "uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en",
            "es": "es", "mx": "es", "ar": "es", "cl": "es", "co": "es", "pe": "es", "fr": "fr", "mc": "fr",
            "it": "it", "pt": "pt", "br": "pt", "nl": "nl", "pl": "pl", "se": "sv", "dk": "da", "cz": "cs", "ru": "ru", "jp": "ja"}
BINS = 1 << 15
#: ASCII letters in lower case, other ASCII as spaces; bytes of other characters stay.
LETTERS = bytes(c | 32 if chr(c).isalpha() else 32 if c < 128 else c for c in range(128)) + bytes(range(128, 256))


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed byte trigrams of all texts in a row, and how many each text has."""
    plain = [b" ".join((t or "").encode().translate(LETTERS).split()) for t in texts]
    plain = [b" " + t + b" " if t else b"" for t in plain]
    sizes = np.array([max(0, len(t) - 2) for t in plain], dtype=np.int64)
    b = np.frombuffer(b"".join(plain) + b"  ", np.uint8).astype(np.uint32)
    grams = ((b[:-2] << np.uint32(16) | b[1:-1] << np.uint32(8) | b[2:]) * np.uint32(2654435761)) >> np.uint32(17)
    inside = np.ones(len(grams), bool)
    ends = np.cumsum([len(t) for t in plain])
    for back in (1, 2):  # trigrams that reach into the next text
        inside[np.maximum(ends - back, 0)[np.array([len(t) > 0 for t in plain], bool)]] = False
    return grams[: ends[-1] if len(ends) else 0][inside[: ends[-1] if len(ends) else 0]], sizes


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed trigrams, one column a language, a last one for any other."""

    languages: tuple[str, ...]
    logs: np.ndarray


def _code(declared: str) -> Column:
    """The language of a declaration like "en-GB"."""
    return F.lower(F.substring_index(declared, "-", 1))


def text_model(docs: DataFrame, key: str, text: str, declared: str, training_rows: int = 20_000,
               least_rows: int = 1) -> TextModel:
    """A model of every language that at least ``least_rows`` rows declare.

    Learns from about ``training_rows`` rows, drawn by a hash of their key, as declared;
    of a rare language, from about a twentieth as many if there are.  A language takes
    128 KB, so raise ``least_rows`` where thousands of invented codes are declared.
    """
    ship_package(docs.sparkSession)
    codes = docs.where(_code(declared).rlike("^[a-z]{2,3}$")).groupBy(_code(declared).alias("code")).count()
    found = {r["code"]: r["count"] for r in codes.where(F.col("count") >= least_rows).collect() if r["code"] not in NO_LANGUAGE}
    languages = tuple(sorted(found))
    every = max(1, math.ceil(docs.count() / training_rows))
    keep = F.create_map(*[F.lit(x) for code, n in found.items() for x in (code, min(every, max(1, n * 20 // training_rows)))])
    keep = keep if found else F.create_map(F.lit(""), F.lit(1))
    rows = docs.where(F.pmod(F.xxhash64(key), F.try_element_at(keep, _code(declared))) == 0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for language, part in b.groupby("declared"):
                seen = np.bincount(_trigrams(list(part["text"]))[0], minlength=BINS)
                at = np.flatnonzero(seen)
                yield pd.DataFrame({"language": language, "gram": at, "n": seen[at]})

    counts = (rows.select(_code(declared).alias("declared"), F.col(text).alias("text"))
              .mapInPandas(count, "language string, gram int, n long")
              .groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    seen = np.full((BINS, len(languages) + 1), 0.5)
    for i, language in enumerate(languages):
        own = counts[counts["language"] == language]
        seen[own["gram"].to_numpy(int), i] += own["n"].to_numpy(float)
    seen[:, -1] = 1  # another language: every trigram is as likely
    return TextModel(languages, np.log(seen / seen.sum(axis=0)).astype(np.float32))


def text_evidence(text: Column, model: np.ndarray) -> Column:
    """Array of each language's log-likelihood of the text; null without letters."""
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 256):
            grams, sizes = _trigrams(list(texts.iloc[at:at + 256]))
            sums = np.zeros((len(sizes), model.shape[1]))
            has = sizes > 0
            if has.any():
                starts = (np.cumsum(sizes) - sizes)[has]
                sums[has] = np.add.reduceat(model[grams], starts, axis=0, dtype=np.float64)
            # Every letter is in three trigrams, but counts as evidence once.
            out += [list(s / 3) if n else None for s, n in zip(sums, sizes)]
        return pd.Series(out)

    return F.pandas_udf(score, "array<double>")(text)


def _total(logs: str) -> Column:
    """Sum of the exponentials of an array of logs, over that of the largest."""
    top = F.array_max(logs)
    return F.aggregate(logs, F.lit(0.0), lambda total, x: total + F.exp(x - top))


def _told(code: Column, language: str, trust: float, languages: tuple[str, ...]) -> Column:
    """Log-likelihood of a code that names the right language with probability ``trust``."""
    return (F.when(code == language, math.log(trust)).when(code.isin(*languages), math.log((1 - trust) / len(languages)))
            .otherwise(0.0))


def identify(docs: DataFrame, key: str, text: str, declared: str, host: str, model: TextModel,
             declared_trust: float = 0.9, suffix_trust: float = 0.8, smoothing: float = 10.0) -> DataFrame:
    """One row per row of ``docs``: key, language, probability.

    ``language`` is null if the text has no letters or is most likely in none of the
    model's languages.  Null hosts and unknown or null declarations say nothing.
    """
    ship_package(docs.sparkSession)
    languages = model.languages
    names = [*languages, "other"]
    labels = F.split(F.lower(F.col(host)), r"\.")
    suffixes = F.create_map(*[F.lit(x) for pair in SUFFIXES.items() for x in pair])
    rows = docs.select(F.col(key).alias("key"), _code(declared).alias("declared"),
                       F.col(host).alias("host"), F.array_join(F.slice(F.reverse(labels), 1, 2), ".").alias("domain"),
                       F.try_element_at(suffixes, F.element_at(labels, -1)).alias("suffix"),
                       text_evidence(F.col(text), model.logs).alias("evidence"))
    rows = settled(rows)
    chances = rows.where("evidence IS NOT NULL").select("host", "domain", F.transform(
        "evidence", lambda x: F.exp(x - F.array_max("evidence"))).alias("p"), _total("evidence").alias("total"))
    by_host = chances.groupBy("host", "domain").agg(
        *[F.sum(F.get("p", F.lit(i)) / F.col("total")).alias(n) for i, n in enumerate(names)])
    by_domain = by_host.groupBy("domain").agg(*[F.sum(n).alias(f"domain_{n}") for n in names])
    whole = by_domain.agg(*[F.sum(f"domain_{n}") for n in names]).first()
    seen = [float(x or 0) for x in whole]
    prior = [(x + 1) / (sum(seen) + len(names)) for x in seen]

    def smoothed(columns: list[str], above: list[Column]) -> list[Column]:
        total = sum((F.col(c) for c in columns), F.lit(0.0))
        return [(F.col(c) + smoothing * a) / (total + smoothing) for c, a in zip(columns, above)]

    of_domain = smoothed([f"domain_{n}" for n in names], [F.lit(p) for p in prior])
    hosts = by_host.where("host IS NOT NULL").join(by_domain, "domain").select(
        "host", *[p.alias(f"prior_{n}") for n, p in zip(names, smoothed(names, of_domain))])
    joint = []
    for i, name in enumerate(names):
        told = F.lit(0.0) if name == "other" else (_told(F.col("declared"), name, declared_trust, languages)
                                                   + _told(F.col("suffix"), name, suffix_trust, languages))
        joint.append(F.get("evidence", F.lit(i)) + told + F.log(F.coalesce(f"prior_{name}", F.lit(prior[i]))))
    best = F.get(F.array(*map(F.lit, names)), F.array_position("joint", F.array_max("joint")) - 1)
    return (rows.join(hosts, "host", "left").select("key", F.when(F.col("evidence").isNotNull(), F.array(*joint)).alias("joint"))
            .select(F.col("key").alias(key), F.when(best != "other", best).alias("language"),
                    (1 / _total("joint")).alias("probability")))


def page_text(html: Column) -> Column:
    """The words of a page: without scripts, styles, comments, tags and entities."""
    return F.regexp_replace(html, r"(?is)<(?:(script|style)\b.*?</\1\s*>|!--.*?-->|[^>]*>)|&#?\w+;", " ")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each web page's language, with its probability."""
    pages = table(spark, tables_dir, "pages").select(
        "page_id", page_text(F.col("html")).alias("text"), F.expr("try_parse_url(url, 'HOST')").alias("host"),
        F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1)).alias("declared"))
    return identify(pages, "page_id", "text", "declared", "host", text_model(pages, "page_id", "text", "declared"))

"""License scans by the digest of a canonical text.

Texts are brought to a canonical form in which case, punctuation, line breaks, copyright lines and
equivalent spellings no longer matter. Its digest is looked up among those of known licences
and licence notices. A match therefore means that the whole text, or a whole line of it, is
that licence. A text that merely mentions one does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from areatally.llm.license_texts import DIGESTS, NAMES, OPENINGS, TEXTS
from areatally.operators.joins import broadcast_if_small

# Spellings that mean the same, as they read once punctuation is gone.
EQUIVALENT = [("licence", "license"), ("sub license", "sublicense"), ("non infringement", "noninfringement"),
              ("non commercial", "noncommercial"), ("acknowledgement", "acknowledgment"),
              ("copyright owner", "copyright holder"), ("https", "http"), ("share alike", "sharealike"),
              ("organisation", "organization"), ("under the terms of", "under")]

# A copyright statement at the start of a line: sign, years and holder, up to the end of the sentence or line, or to
# where a licence begins. Licences also have lines that start with "copyright" or with an item "(c)": those stay.
SIGN = (r"(?:(?i:copyright)[ \t:,]*(?:(?i:\(c\)|by )|[©\d\[{<]|(?!(?i:holder|owner|notice|law|licen))\p{Lu})|©|"
        r"(?i:\(c\))(?=[^\n.]*\b(?:19|20)\d\d\b|(?i:[ \t]*copyright)|[ \t]+(?:\p{Lu}[\p{L}.'-]*+[ \t,]*+){1,6}+$))")
BEGINNING = (r"(?i:all rights reserved|(?:licensed|released|distributed|available) under|permission is hereby|"
             r"permission to use|redistribution and use|everyone is permitted|"
             r"this (?:work|software|file|program|library) is)\b")
SENTENCE_END = r"(?<!\b(?i:\p{L}|inc|ltd|co|corp|jr|sr|dr|st|al))\.(?=\s|$)"
COPYRIGHT = (rf"(?m)^[^\p{{L}}\p{{N}}\n]*{SIGN}[^\n]*?(?:{SENTENCE_END}|$|(?=\b{BEGINNING}))"
             r"(?:[ \t]*(?i:all rights reserved)\b\.?)?")


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line that holds more than a copyright statement, as an array."""
    plain = F.lower(F.regexp_replace(text, COPYRIGHT, ""))
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, same in EQUIVALENT:
        plain = F.replace(plain, F.lit(spelling), F.lit(same))
    return F.transform(F.split(plain, "\n"), lambda line: F.trim(line))


def whole(lines: Column) -> Column:
    """Canonical lines as one text; spellings that a line break cut are made equal too."""
    text = F.array_join(F.filter(lines, lambda x: x != ""), " ")
    for spelling, same in EQUIVALENT:
        text = F.replace(text, F.lit(spelling), F.lit(same)) if " " in spelling else text
    return text


def known_licenses(spark: SparkSession) -> DataFrame:
    """Rows (``license_id``, ``text``, ``digest``): short licences in full, notices that name a
    licence, and long licences by the digest of their canonical form alone."""
    notices = [(i, f"{opening} {name}.") for i, names in NAMES.items() for name in names
               for opening in OPENINGS]
    long = [(i, None, digest) for i, digests in DIGESTS.items() for digest in digests]
    return spark.createDataFrame([*((i, text, None) for i, text in [*TEXTS.items(), *notices]), *long],
                                 "license_id string, text string, digest string")


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Find the documents that are a known licence and the lines that are one.

    Returns a row for each match: ``doc_id``, ``unit`` (``text`` or ``line``), ``line``
    (from 1; 0 for the whole text), ``license_id`` and ``digest``. A document of a single line
    matches as a text only. Null and empty texts match nothing, repeated rows match
    repeatedly, and known texts that are equal in canonical form all match.
    """
    digest = F.sha2(whole(canonical_lines(F.col("text"))), 256)
    digests = known.select("license_id", (F.coalesce("digest", digest) if "digest" in known.columns else digest)
                           .alias("digest"))
    lines = docs.select(F.col("doc_id").cast("long"), canonical_lines(F.col("text")).alias("_lines"))
    units = F.concat(F.array(whole(F.col("_lines"))),
                     F.when(F.size(F.filter("_lines", lambda x: x != "")) > 1, F.col("_lines"))
                     .otherwise(F.array().cast("array<string>")))
    return (lines.select("doc_id", F.posexplode(units).alias("line", "_unit")).where("_unit <> ''")
            .select("doc_id", F.when(F.col("line") == 0, "text").otherwise("line").alias("unit"), "line",
                    F.sha2("_unit", 256).alias("digest"))
            .join(broadcast_if_small(digests.distinct()), "digest")
            .select("doc_id", "unit", "line", "license_id", "digest"))

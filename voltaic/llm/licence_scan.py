"""Find licence statements by a positional index of their rarest words.

Each licence phrase is looked up by that word of its key that the fewest
documents hold; as the key must stand word for word, no place is missed. Where
the word stands in a text, its offset in the phrase gives the place where the
phrase would start, and the words there are compared. Texts without any of these
rare words, nearly all of them, need no further look.
Every step works inside a row with built-in functions, so no text is shuffled.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltaic.sources.tables import read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MIN_SHARE = 0.8


class Licence(NamedTuple):
    """A phrase and its label; ``key`` must stand word for word, ``base``
    phrases wholly so, of the others ``MIN_SHARE`` of the words."""

    label: str
    phrase: str
    key: str
    base: bool = False


# Licence names, then the opening words of well-known licence texts.
LICENCES = (
    Licence("apache", "apache license", "apache license", True),
    Licence("cc-by", "cc by", "cc by", True),
    Licence("gpl", "gnu general public license", "gnu general public license", True),
    Licence("mit", "mit license", "mit license", True),
    Licence("agpl", "gnu affero general public license", "affero"),
    Licence("lgpl", "gnu lesser general public license", "lesser"),
    Licence("mpl", "mozilla public license", "mozilla public license"),
    Licence("cc-by-nc", "cc by nc", "cc by nc"),
    Licence("cc-by-sa", "cc by sa", "cc by sa"),
    Licence("apache", "licensed under the apache license version 2 0", "apache license"),
    Licence("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
            "source and binary forms"),
    Licence("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license",
            "general public license"),
    Licence("isc", "permission to use copy modify and or distribute this software for any purpose", "distribute this"),
    Licence("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
            "hereby granted"),
)


def text_words(text: str) -> Column:
    """Lower-case words of a text: runs of letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _strings(words) -> Column:
    return F.array(*(F.lit(w) for w in words))


def word_documents(docs: DataFrame, text: str) -> dict[str, int]:
    """Number of documents that hold each licence word; one row per such word."""
    vocabulary = sorted({w for licence in LICENCES for w in licence.key.split()})
    found = docs.select(F.explode(F.array_intersect(text_words(text), _strings(vocabulary))).alias("word"))
    return {w: 0 for w in vocabulary} | {r["word"]: r["n"] for r in
                                         found.groupBy("word").agg(F.count("*").alias("n")).collect()}


def _places(licence: Licence, rare: str) -> Column:
    """Places of one phrase, from the positions of the rarest word of its key."""
    phrase = licence.phrase.split()
    length, lead = len(phrase), phrase.index(licence.key.split()[0])
    key = licence.key.split()
    while phrase[lead: lead + len(key)] != key:
        lead = phrase.index(key[0], lead + 1)

    offset = lead + key.index(rare)
    starts = F.transform(F.filter("hits", lambda h: (h["word"] == rare) & (h["at"] >= offset)), lambda h: h["at"] - offset)

    def share(start):
        same = F.zip_with(F.slice("words", start + 1, length), _strings(phrase), lambda a, b: a.eqNullSafe(b))
        return F.size(F.filter(same, lambda s: s)) / F.lit(length)

    compared = F.transform(F.filter(starts, lambda s: F.slice("words", s + lead + 1, len(key)) == _strings(key)),
                           lambda s: F.struct(F.lit(licence.label).alias("label"), F.lit(licence.base).alias("base"),
                                              s.cast("long").alias("start"), share(s).alias("share")))
    return F.filter(compared, lambda p: p["share"] >= (1.0 if licence.base else MIN_SHARE))


def scan_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Licence phrases of every text.

    Adds ``n_words``, ``n_base`` (places of licence names), ``first_word`` and
    ``last_word`` (their smallest and largest start, null without any),
    ``base_labels``, ``labels`` (names and licence texts; sorted and joined by
    commas, empty without any) and ``score``, the largest share of a phrase's
    words found, 0 without any. They replace input columns of the same names.
    A null text counts as empty.
    """
    documents = word_documents(docs, text)
    rarest = [min(x.key.split(), key=lambda w: (documents[w], w)) for x in LICENCES]
    wanted = sorted(set(rarest))
    own = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    positions = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    none = F.array().cast("array<struct<word:string,at:int>>")
    hits = F.when(F.arrays_overlap("words", _strings(wanted)),
                  F.filter(positions, lambda h: h["word"].isin(wanted))).otherwise(none)
    nothing = F.array().cast("array<struct<label:string,base:boolean,start:bigint,share:double>>")
    found = F.when(F.size("hits") > 0, F.concat(*(_places(x, r) for x, r in zip(LICENCES, rarest)))).otherwise(nothing)
    scanned = (docs.select(own.alias("own"), text_words(text).alias("words"))
               .withColumn("hits", hits).withColumn("found", found)
               .withColumn("names", F.filter("found", lambda p: p["base"])))
    results = {
        "n_words": F.size("words").cast("long"),
        "n_base": F.size("names").cast("long"),
        "first_word": F.array_min("names.start"),
        "last_word": F.array_max("names.start"),
        "base_labels": F.array_join(F.array_sort(F.array_distinct("names.label")), ","),
        "labels": F.array_join(F.array_sort(F.array_distinct("found.label")), ","),
        "score": F.coalesce(F.array_max("found.share"), F.lit(0.0)),
    }
    return scanned.select(*(F.col(f"own.`{c}`") for c in docs.columns if c not in results),
                          *(value.alias(name) for name, value in results.items()))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels and places of every document."""
    return scan_licences(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

"""Find licenses named in documents by ordered signature rules.

Hundreds of patterns would cost too much on every text, so each has a keyword,
and is tried only where that occurs. Of overlapping detections the one with
the higher priority stands: "Apache License" says nothing new inside "Apache
License, Version 2.0".
"""

from __future__ import annotations

import string
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.llm.license_rules import license_rules

#: Phrases that are reported wherever they stand, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: How sure a phrase alone is.
PHRASE_CERTAINTY = 0.5
#: Text is searched in windows of so many characters; those around them are seen too, more than any signature is long.
WINDOW, MARGIN = 1000, 300

def plain_words(text: Column | str) -> Column:
    """The words of a text, with A-Z in lower case and one space between, before and after them; null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _has_keyword(words: Column) -> Column:
    """Whether the keyword of any rule occurs: most texts need no further look."""
    keywords = sorted({keyword for _, _, keyword, _, _ in license_rules()})
    by_letter = groupby(keywords, key=lambda keyword: keyword[0])  # so that a word is compared with few keywords
    return words.rlike(f" (?:{'|'.join(letter + '(?:' + '|'.join(k[1:] for k in own) + ')' for letter, own in by_letter)}) ")


def _found_in(window: Column, rules: Column) -> Column:
    """All detections in a window as (start, -end, priority, label, certainty), in this order."""

    def places(rule: Column) -> Column:
        pattern = F.concat(F.lit("(?<= )"), rule["pattern"], F.lit("(?= )"))
        parts = F.array(F.struct(F.split(window, pattern, -1).alias("between"), F.regexp_extract_all(window, pattern, F.lit(0)).alias("found")))
        return F.flatten(F.transform(parts, lambda part: F.transform(part["found"], lambda own, place: place_of(part, own, place, rule))))

    def place_of(part: Column, own: Column, place: Column, rule: Column) -> Column:
        before = F.array_join(F.slice(part["between"], 1, place + 1), ""), F.array_join(F.slice(part["found"], 1, place), "")
        start = F.length(before[0]) + F.length(before[1])
        return F.struct(start.alias("start"), (-start - F.length(own)).alias("minus_end"), rule["priority"].alias("priority"),
                        rule["label"].alias("label"), rule["certainty"].alias("certainty"))

    gated = F.filter(rules, lambda rule: F.contains(window, F.concat(F.lit(" "), rule["keyword"], F.lit(" "))))
    return F.array_sort(F.flatten(F.transform(gated, places)))


def _standing(found: Column) -> Column:
    """Detections that no other one of the same or a higher priority contains."""

    def contained(own: Column, place: Column) -> Column:
        def covers(other: Column) -> Column:
            around = (other["start"] <= own["start"]) & (other["minus_end"] <= own["minus_end"])
            larger = (other["start"] < own["start"]) | (other["minus_end"] < own["minus_end"])
            return around & ((other["priority"] < own["priority"]) | ((other["priority"] == own["priority"]) & larger))

        return F.exists(found, covers)

    return F.filter(found, lambda own, place: ~contained(own, place))


def detections(words: Column) -> Column:
    """Licenses found in a text of :func:`plain_words`, as distinct (label, certainty)."""
    rules = F.array(*[
        F.struct(F.lit(priority).alias("priority"), F.lit(label).alias("label"), F.lit(keyword).alias("keyword"),
                 F.lit(pattern).alias("pattern"), F.lit(certainty).alias("certainty"))
        for priority, label, keyword, pattern, certainty in license_rules()
    ])
    windows = F.regexp_extract_all(words, F.lit(f"(?s).{{1,{WINDOW}}}"), F.lit(0))

    def search(own: Column, place: Column, all_windows: Column) -> Column:
        before = F.when(place > 0, F.right(F.get(all_windows, place - 1), F.lit(MARGIN))).otherwise("")
        after = F.coalesce(F.left(F.get(all_windows, place + 1), F.lit(MARGIN)), F.lit(""))
        first = F.length(before)
        window = F.array(F.struct(F.concat(before, own, after).alias("text"), first.alias("first"), (first + F.length(own)).alias("end")))
        return F.flatten(F.transform(window, own_detections))

    def own_detections(window: Column) -> Column:
        found = F.transform(F.filter(F.array(window["text"]), _has_keyword), lambda text: _found_in(text, rules))
        found = F.transform(found, _standing)
        return F.filter(F.flatten(found), lambda one: (one["start"] >= window["first"]) & (one["start"] < window["end"]))

    each = F.transform(F.array(windows), lambda all_windows: F.flatten(F.transform(all_windows, lambda own, place: search(own, place, all_windows))))
    return F.array_distinct(F.transform(F.flatten(each), lambda one: F.struct(one["label"].alias("label"), one["certainty"].alias("certainty"))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """For every document the licenses that it names.

    Returns doc_id, n_words, n_base (places where a phrase of ``PHRASES``
    stands), first_word and last_word (the words that the first and the last of
    them begin with, counted from 0; null without any), base_labels (their
    labels), labels (these and those of all signatures), both distinct, sorted
    and joined by commas, and score: how sure the surest detection is, 0 without any.

    Needs doc_id and text and ignores other columns. Null and empty texts have
    no words. Every row is judged by itself, so repeated rows have equal results.
    """
    own = docs.select("doc_id", plain_words("text").alias("words"))
    counted = own.withColumn("n_words", F.when(F.length("words") > 2, _spaces(F.col("words")) - 1).otherwise(F.lit(0).cast("long")))
    places, first, last, labels = [], [], [], []
    for phrase, label in PHRASES.items():
        here = F.contains("words", F.lit(f" {phrase} "))
        places.append(F.when(here, F.regexp_count("words", F.lit(f"(?<= ){phrase}(?= )"))).otherwise(0).cast("long"))
        first.append(F.when(here, _spaces(F.substring_index("words", f" {phrase} ", 1))))
        after = _spaces(F.substring_index("words", f" {phrase} ", -1))
        last.append(F.when(here, F.col("n_words") - after - len(phrase.split())))
        labels.append(F.when(here, F.lit(label)))
    found = F.when(_has_keyword(F.col("words")), detections(F.col("words"))).otherwise(F.array().cast("array<struct<label:string,certainty:double>>"))
    base = counted.select(
        "doc_id", "n_words", sum(places[1:], places[0]).alias("n_base"), F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"),
        F.array_sort(F.array_compact(F.array(*labels))).alias("base"), found.alias("found"),
    )
    surest = F.coalesce(F.array_max(F.col("found.certainty")), F.lit(0.0))
    return base.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("found.label"))), ",").alias("labels"),
        F.greatest(surest, F.when(F.col("n_base") > 0, PHRASE_CERTAINTY).otherwise(0.0)).alias("score"),
    )

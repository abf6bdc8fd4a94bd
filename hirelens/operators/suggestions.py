"""Completing what a searcher has typed so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHORTEST = 2
LONGEST = 50


def _tidy(text: F.Column) -> F.Column:
    """Without outer white space, and with one space for each inner stretch of it."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def title_phrases(postings: DataFrame) -> DataFrame:
    """(phrase, postings): every phrase of the titles and the number of postings that have it.

    Titles are cut at everything but letters, digits and white space; a phrase is
    such a piece read from any of its words to its end.
    """
    pieces = F.transform(F.regexp_extract_all("title", F.lit(r"[\p{L}\p{N}\s]+"), 0), lambda run: F.split(_tidy(run), " "))
    endings = F.transform(pieces, lambda w: F.transform(w, lambda _, i: F.array_join(F.slice(w, i + 1, F.size(w)), " ")))
    phrases = postings.select(F.explode(F.array_distinct(F.flatten(endings))).alias("phrase"))
    return phrases.where("phrase != ''").groupBy("phrase").agg(F.count("*").alias("postings"))


def keyword_suggestions(requests: DataFrame, postings: DataFrame, k: int = 10) -> DataFrame:
    """(typed, rank, phrase, postings): for each typed keyword, the k commonest title phrases that begin with it.

    Each distinct phrase meets the typed texts through its own beginnings, as
    equal keys; ties go by spelling.
    """
    typed = requests.where("keyword is not null").select(_tidy(F.col("keyword")).alias("typed")).distinct()
    typed = typed.where(F.length("typed").between(SHORTEST, LONGEST))
    lengths = F.sequence(F.lit(SHORTEST), F.least(F.length("phrase"), F.lit(LONGEST)))
    begins = title_phrases(postings).where(F.length("phrase") >= SHORTEST).select(
        "phrase", "postings", F.explode(F.transform(lengths, lambda n: F.substring("phrase", F.lit(1), n))).alias("typed"))
    order = Window.partitionBy("typed").orderBy(F.desc("postings"), "phrase")
    found = begins.join(typed, "typed").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("typed", F.col("rank").cast("int").alias("rank"), "phrase", "postings")

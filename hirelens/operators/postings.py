"""Alternative title postings for synonym, prefix, fuzzy, stop-word, shingle and suffix search.

Each builder turns the one-row-per-posting catalog into a postings table
with array functions inside the row, so building needs no shuffle besides
the final de-duplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import words

# Default stop list for title postings (compared lower-case).
STOP_WORDS = ("a", "an", "and", "at", "for", "in", "of", "on", "or", "the", "to", "up", "with")


def _title_words(postings: DataFrame) -> DataFrame:
    return postings.select("job_id", F.coalesce(words(F.col("title")), F.array().cast("array<string>")).alias("w"))


def _runs(w: F.Column, length: int) -> F.Column:
    """Structs (pos, text) of every run of ``length`` consecutive words, pos 1-based."""
    return F.when(
        F.size(w) >= length,
        F.transform(
            F.sequence(F.lit(1), F.size(w) - length + 1),
            lambda p: F.struct(p.alias("pos"), F.array_join(F.slice(w, p, length), " ").alias("text")),
        ),
    ).otherwise(F.array().cast("array<struct<pos:int,text:string>>"))


def synonym_postings(postings: DataFrame, rules: DataFrame) -> DataFrame:
    """(job_id, pos, term): title words plus every phrase of a rule matched at a position.

    A rule is a comma-separated list of equivalent phrases.  Where title words
    p, p+1, ... equal one phrase of a rule, each phrase of the rule is added
    with its i-th word at position p + i.
    """
    phrases = rules.select("rule_id", F.explode(F.split("rule", ",")).alias("phrase")).select(
        "rule_id", words(F.trim("phrase")).alias("pw")
    ).where(F.size("pw") > 0).select("rule_id", "pw", F.array_join("pw", " ").alias("key"), F.size("pw").alias("len"))
    lengths = sorted(r["len"] for r in phrases.select("len").distinct().collect())
    tw = _title_words(postings)
    originals = tw.select("job_id", F.posexplode("w").alias("pos", "term")).select(
        "job_id", (F.col("pos") + 1).cast("int").alias("pos"), "term"
    )
    result = originals
    if lengths:
        runs = F.concat(*[_runs(F.col("w"), n) for n in lengths])
        grams = tw.select("job_id", F.inline(runs)).withColumnRenamed("text", "key")
        matched = grams.join(phrases.select("rule_id", "key"), "key").select("job_id", "pos", "rule_id").distinct()
        expanded = matched.join(phrases.select("rule_id", "pw"), "rule_id").select(
            "job_id", F.col("pos").alias("start"), F.posexplode("pw").alias("i", "term")
        ).select("job_id", (F.col("start") + F.col("i")).cast("int").alias("pos"), "term")
        result = result.unionByName(expanded)
    return result.distinct().select("job_id", "pos", "term")


def prefix_postings(postings: DataFrame, lo: int = 2, hi: int = 7) -> DataFrame:
    """(job_id, prefix): prefixes of lo..min(hi, len) characters of every title word."""
    tw = _title_words(postings)
    prefixes = F.flatten(F.transform(
        "w",
        lambda x: F.when(
            F.length(x) >= lo,
            F.transform(F.sequence(F.lit(lo), F.least(F.lit(hi), F.length(x))), lambda k: F.substring(x, 1, k)),
        ).otherwise(F.array().cast("array<string>")),
    ))
    return tw.select("job_id", F.explode(F.array_distinct(prefixes)).alias("prefix"))


def ngram_postings(postings: DataFrame, lo: int = 2, hi: int = 5) -> DataFrame:
    """(job_id, gram): every substring of lo..hi code points of the title as stored."""
    t = F.col("title")
    grams = F.flatten(F.transform(
        F.sequence(F.lit(lo), F.lit(hi)),
        lambda n: F.when(
            F.length(t) >= n,
            F.transform(F.sequence(F.lit(1), F.length(t) - n + 1), lambda i: F.substring(t, i, n)),
        ).otherwise(F.array().cast("array<string>")),
    ))
    return postings.where(t.isNotNull()).select("job_id", F.explode(F.array_distinct(grams)).alias("gram"))


def stopword_postings(postings: DataFrame, stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """(term, job_id): title words whose lower-case form is not a stop word."""
    stops = F.array(*[F.lit(s) for s in stop_words])
    kept = F.filter("w", lambda x: ~F.array_contains(stops, F.lower(x)))
    return _title_words(postings).select(F.explode(F.array_distinct(kept)).alias("term"), "job_id")


def shingle_postings(postings: DataFrame, max_words: int = 3) -> DataFrame:
    """(job_id, shingle): lower-cased runs of 1..max_words consecutive title words."""
    tw = _title_words(postings).select("job_id", F.transform("w", lambda x: F.lower(x)).alias("w"))
    runs = F.concat(*[_runs(F.col("w"), n) for n in range(1, max_words + 1)])
    return tw.select("job_id", F.explode(F.array_distinct(F.transform(runs, lambda r: r["text"]))).alias("shingle"))


def reverse_postings(postings: DataFrame) -> DataFrame:
    """(job_id, term): lower-case title words with their code points reversed."""
    rev = F.transform("w", lambda x: F.reverse(F.lower(x)))
    return _title_words(postings).select("job_id", F.explode(F.array_distinct(rev)).alias("term"))

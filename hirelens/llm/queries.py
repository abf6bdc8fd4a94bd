"""One function per corpus job, (spark, table_dir) -> DataFrame, reading ``<table_dir>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import language_id, mixing, near_duplicates, packing, page_text, phrases, quality_classifier, quality_rules, site_trust, toxicity, warc
from hirelens.session import apply_required_conf


def read(spark: SparkSession, table_dir: str, table: str) -> DataFrame:
    apply_required_conf(spark)
    return spark.read.parquet(f"{table_dir}/{table}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE vocabulary of 50,000 tokens in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def fold(folds: int) -> Column:
    """A document's cross-validation fold, from its id alone; rows without id go to fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds)), F.lit(0))


def quality_ledger(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the standard policy."""
    judged = quality_rules.ledger(read(spark, table_dir, "documents"), keep=["doc_id"])
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("standard").alias("kept"),
        "failed_rules",
    )


def quality_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Learned quality of every document; one fold in four is held out of the training."""
    docs, labels = read(spark, table_dir, "documents"), read(spark, table_dir, "labels")
    model = quality_classifier.fit(docs, labels.where(fold(4) != 2))
    scored = quality_classifier.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(4) == 2).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of every document and its toxic passages; one fold in five is held out of the training."""
    docs, labels = read(spark, table_dir, "documents"), read(spark, table_dir, "labels")
    model = toxicity.fit(docs, labels.where(fold(5) != 0))
    scored = toxicity.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_passages")


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences, with a checksum of its tokens."""
    pieces = packing.pack(read(spark, table_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's group of near-duplicates: at least 85 % of their three-word shingles in common."""
    how = near_duplicates.Similarity(shingle_words=3, percent=85)
    return near_duplicates.near_duplicates(read(spark, table_dir, "documents"), how)


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's probability in a mix with flattened source, language and topic shares, and whether it is drawn."""
    return mixing.mix(read(spark, table_dir, "documents")).select("doc_id", "mix.*")


URL_ALLOW = ["org/", "com/fr/"]
URL_BLOCK = ["example.org/es/", "example.org/en/1", "com/de/"]


def url_verdicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page's url judged by the allow and block rules, else by its site's trust."""
    return site_trust.judge(read(spark, table_dir, "pages"), site_trust.rule_table(spark, URL_ALLOW, URL_BLOCK))


def page_main_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """The main text of every page, without what its site repeats or marks as surroundings."""
    return page_text.main_text(read(spark, table_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def predicted_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document; one fold in four is held out of the training."""
    docs = read(spark, table_dir, "documents")
    model = language_id.fit(docs.where(fold(4) != 2))
    return language_id.identify(docs, model, keep=["doc_id"]).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every page as read back from the web archives it was written to: payload size and digest, and what it repeats."""
    pages = read(spark, table_dir, "pages")
    files = warc.write_archives(pages)
    records = warc.read_archives(files, ["record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
    key = pages.schema["page_id"].dataType
    return records.select(
        warc.key_of(F.col("record_id")).cast(key).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.key_of(F.col("refers_to")).cast(key).alias("refers_to"))


def phrase_collocations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each language's 2,000 phrases that most exceed chance, of those with 100 occurrences or more."""
    found = phrases.collocations(read(spark, table_dir, "documents"), top=2000)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order; each takes (spark, docs, table_dir) and
returns a DataFrame, which is written as Parquet before the next step reads it.
``table_dir`` holds the tables the models learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.llm import mixing, near_duplicates, packing, quality_classifier, quality_rules
from hirelens.llm.queries import default_tokenizer, read
from hirelens.session import cut_lineage


def reject_by_rules(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that break no rule of the standard policy."""
    return quality_rules.keep_passing(docs)


def reject_by_score(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents that the quality model, learned from the labelled raw documents, finds likelier good than bad."""
    model = quality_classifier.fit(read(spark, table_dir, "documents"), read(spark, table_dir, "labels"))
    return quality_classifier.keep_good(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: 80 % of five-word shingles in common."""
    return near_duplicates.keep_one_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents drawn so that large sources, languages and kinds of writing weigh less."""
    return mixing.draw(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Every piece of every document with its place in the training sequences and its tokens."""
    return packing.pack(docs, default_tokenizer())


STAGES = [
    ("quality rules", reject_by_rules),
    ("quality classifier", reject_by_score),
    ("near-duplicates", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read(spark, table_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, table_dir), name.replace(" ", "-"))
    return docs

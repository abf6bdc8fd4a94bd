"""Dictionary, feature, postings and split jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs import common
from hirelens.operators import features as FE
from hirelens.operators import postings as PO
from hirelens.operators import splits as SP
from hirelens.sources import tables


def index_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """user_id values numbered from 0 by falling frequency."""
    return FE.index_keys(tables.interactions(spark, table_dir), "user_id")


def id_dictionary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Frequency numbering of user_id, job_id, job, location and level."""
    return FE.id_dictionary(tables.interactions(spark, table_dir))


def build_vocabulary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sorted vocabularies of users, jobs, locations, levels, categories and skills."""
    return FE.build_vocabulary(tables.interactions(spark, table_dir), tables.job_catalog(spark, table_dir))


def time_buckets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rating times in 1000 even buckets."""
    return FE.time_buckets(tables.ratings(spark, table_dir).select("user_id", "item_id", "epoch_s"), "epoch_s", 1000)


def standardize(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rating times as z-scores."""
    return FE.standardize(tables.ratings(spark, table_dir).select("user_id", "item_id", "epoch_s"), "epoch_s")


def vectorize_text(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title token ids by frequency vocabulary."""
    return FE.vectorize_text(common.postings(spark, table_dir))


def synonym_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title postings expanded by the synonym rules."""
    return PO.synonym_postings(common.postings(spark, table_dir), tables.synonym_rules(spark, table_dir))


def prefix_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title word prefixes of 2 to 7 characters."""
    return PO.prefix_postings(common.postings(spark, table_dir))


def ngram_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title character 2- to 5-grams."""
    return PO.ngram_postings(common.postings(spark, table_dir))


def stopword_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title postings without stop words."""
    return PO.stopword_postings(common.postings(spark, table_dir))


def shingle_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Lower-cased 1- to 3-word title shingles."""
    return PO.shingle_postings(common.postings(spark, table_dir))


def reverse_postings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reversed lower-case title words."""
    return PO.reverse_postings(common.postings(spark, table_dir))


def sample_keys(spark: SparkSession, table_dir: str) -> DataFrame:
    """The three smallest rated user ids."""
    return SP.sample_keys(tables.ratings(spark, table_dir), "user_id", 3)


def random_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row counts of an 80/20 seeded random split of the ratings."""
    train, test = SP.random_split(tables.ratings(spark, table_dir), (0.8, 0.2), 42)
    return SP.part_counts({"train": train, "test": test})


def shuffle_take_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row counts of a seeded shuffle cut into 80% train and the next 20% test."""
    train, test = SP.shuffle_take_split(tables.ratings(spark, table_dir), seed=42)
    return SP.part_counts({"train": train, "test": test})


def vectorize_skills(spark: SparkSession, table_dir: str) -> DataFrame:
    """Older postings' skills as number lists over the catalog's skills."""
    return FE.vectorize_skills(tables.seeded_jobs(spark, table_dir), tables.job_catalog(spark, table_dir))

"""Search jobs over the catalog and the search-request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs import common
from hirelens.operators import search as S
from hirelens.operators.index_updates import INDEX_SCHEMA, apply_changes, index_changes
from hirelens.operators import suggestions
from hirelens.operators.profiles import short_term_profile
from hirelens.operators.recs import touched_job_recs
from hirelens.plans import search as plans
from hirelens.session import cut_lineage, scratch_path
from hirelens.sources import tables
from hirelens.sources.published import PublishedTable


def new_index_table(spark: SparkSession) -> PublishedTable:
    """An empty search index in the session's checkpoint folder, spread by term."""
    return PublishedTable(scratch_path(spark, "search-index"), INDEX_SCHEMA, ["term"])


def build_search_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Case-sensitive (field, term, job_id) postings of the current catalog, as stored in a new table."""
    table = new_index_table(spark)
    table.update(common.index(spark, table_dir), lambda rows, new: new)
    return table.read(spark)


def search_index_updates(spark: SparkSession, table_dir: str, table: PublishedTable | None = None) -> DataFrame:
    """The terms that catalog re-posts add and remove; ``table`` (a new one by default) gets them applied."""
    changes = cut_lineage(index_changes(tables.job_catalog(spark, table_dir)), "index-changes")
    (table or new_index_table(spark)).update(changes, apply_changes)
    return changes


def facet_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Postings passing each distinct (location, level) filter of the requests."""
    return S.facet_filter(tables.search_requests(spark, table_dir), common.postings(spark, table_dir))


def search_title(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title search, boost 1, top 100 per request."""
    p = common.postings(spark, table_dir)
    return S.search_title(tables.search_requests(spark, table_dir), S.build_search_index(p), p)


def search_multi_field(spark: SparkSession, table_dir: str) -> DataFrame:
    """Title + category + skill search with facet filters, top 40 per request."""
    p = common.postings(spark, table_dir)
    return S.search_multi_field(tables.search_requests(spark, table_dir), S.build_search_index(p), p)


def search_cross_fields(spark: SparkSession, table_dir: str) -> DataFrame:
    """Best-field-per-word search over title, location and level, top 100 per request."""
    return S.search_cross_fields(tables.search_requests(spark, table_dir), common.index(spark, table_dir))


def hit_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Multi-field hits per request before the cut."""
    p = common.postings(spark, table_dir)
    return S.hit_counts(tables.search_requests(spark, table_dir), S.build_search_index(p), p)


def personalized_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ten postings per search request, re-ranked by the user's recs and short-term taste."""
    p = common.postings(spark, table_dir)
    events = common.searcher_events(spark, table_dir)
    return plans.personalized_search(
        tables.search_requests(spark, table_dir), p, S.build_search_index(p), touched_job_recs(events), short_term_profile(events, p))


def keyword_suggestions(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten commonest title phrases that begin with each typed keyword."""
    return suggestions.keyword_suggestions(tables.search_requests(spark, table_dir), common.postings(spark, table_dir))

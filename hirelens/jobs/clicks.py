"""Jobs over the clicks on search results and home feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.jobs import common
from hirelens.jobs.feeds import home_feed
from hirelens.operators.profiles import short_term_profile
from hirelens.operators.recs import touched_job_recs
from hirelens.operators.search import build_search_index
from hirelens.plans import clicks as C
from hirelens.plans.search import score_candidates
from hirelens.sources import tables


def search_click_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hit rate, reciprocal rank and discounted gain of clicked postings, by text and after personalisation."""
    p, requests = common.postings(spark, table_dir), tables.search_requests(spark, table_dir)
    clicks = tables.result_clicks(spark, table_dir)
    clicked = requests.join(clicks.where("job_id is not null").select("request_id"), "request_id", "left_semi")
    events = common.searcher_events(spark, table_dir)
    scored = score_candidates(clicked, p, build_search_index(p), touched_job_recs(events), short_term_profile(events, p))
    return C.search_click_quality(scored, requests, clicks)


def feed_click_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Click-through of the home feed by source and place."""
    return C.feed_click_quality(home_feed(spark, table_dir), tables.result_clicks(spark, table_dir))


def application_attribution(spark: SparkSession, table_dir: str) -> DataFrame:
    """The search or feed click that led to each application."""
    return C.application_attribution(tables.interactions(spark, table_dir), tables.result_clicks(spark, table_dir),
                                     tables.search_requests(spark, table_dir))

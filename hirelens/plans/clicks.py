"""What people did with what they were shown: clicks on search results and feeds, and the applications they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.facets import anonymous_user
from hirelens.operators.events import distinct_events


def search_click_quality(scored: DataFrame, requests: DataFrame, clicks: DataFrame, size: int = 10) -> DataFrame:
    """How high search places the postings people then clicked, by text score alone and after personalisation.

    ``scored`` has each request's candidates as ``score_candidates`` returns them.
    A click counts once per request and job; clicked jobs outside the first
    ``size`` places are misses.
    """
    personal = Window.partitionBy("request_id").orderBy(F.round("score", 6).desc(), F.col("text_rank").asc())
    placed = scored.select("request_id", "job_id", F.col("text_rank").alias("text"), F.row_number().over(personal).alias("personal"))
    wanted = clicks.where("request_id is not null and job_id is not null").select("request_id", "job_id").distinct()
    audience = F.when(anonymous_user(F.col("username")), "anonymous").otherwise("known")
    wanted = wanted.join(requests.select("request_id", audience.alias("audience")), "request_id")
    both = F.array(*[F.struct(F.lit(r).alias("ranking"), F.when(F.col(r) <= size, F.col(r)).alias("place")) for r in ("text", "personal")])
    places = wanted.join(placed, ["request_id", "job_id"], "left").select("request_id", "audience", F.inline(both))
    gain = lambda place: 1 / F.log2(place + 1)
    per_request = places.groupBy("ranking", "audience", "request_id").agg(
        F.count("*").alias("clicks"), F.count("place").alias("found"), F.min("place").alias("first"), F.sum(gain(F.col("place"))).alias("dcg"))
    best = F.aggregate(F.sequence(F.lit(1), F.least("clicks", F.lit(size)).cast("int")), F.lit(0.0), lambda total, place: total + gain(place))
    return per_request.groupBy("ranking", "audience").agg(
        F.count("*").alias("requests"), F.sum("clicks").alias("clicks"), F.sum("found").alias("found"),
        (F.sum("found") / F.sum("clicks")).alias("hit_rate"), F.avg(F.coalesce(1 / F.col("first"), F.lit(0.0))).alias("mrr"),
        F.avg(F.coalesce("dcg", F.lit(0.0)) / best).alias("ndcg"))


def feed_click_quality(feeds: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click-through of the home feed by source and place, and the clicks on what the feed didn't hold.

    Clicks outside the feed have the source ``outside`` and rank 0; that row is
    always there.
    """
    clicked = clicks.where("request_id is null and user_id is not null and job_id is not null").select("user_id", "job_id").distinct()
    met = feeds.select("user_id", "job_id", "source", "rank").withColumn("shown", F.lit(1)).join(
        clicked.withColumn("clicked", F.lit(1)), ["user_id", "job_id"], "full_outer")
    totals = met.groupBy(F.coalesce("source", F.lit("outside")).alias("source"), F.coalesce("rank", F.lit(0)).alias("rank")).agg(
        F.sum("shown").alias("shown"), F.count("clicked").alias("clicked"))
    none = feeds.sparkSession.range(1).select(F.lit("outside").alias("source"), F.lit(0).alias("rank"), F.lit(None).cast("long").alias("shown"),
                                              F.lit(0).cast("long").alias("clicked"))
    merged = totals.unionByName(none).groupBy("source", "rank").agg(F.sum("shown").alias("shown"), F.sum("clicked").alias("clicked"))
    return merged.withColumn("rate", F.col("clicked") / F.col("shown"))


def application_attribution(events: DataFrame, clicks: DataFrame, requests: DataFrame) -> DataFrame:
    """Each application with the newest earlier click of its user on its job, and the search that showed it.

    Applications and clicks of a user and job are put in time order together, so
    each application looks back once and no pair of them becomes a row.  Anonymous
    users' applications are credited to nothing.
    """
    applied = events.where("behavior = 'apply' and user_id is not null and job_id is not null")
    applied = distinct_events(applied.select("seq", "user_id", "job_id", "ts"))
    clicked = clicks.where(~anonymous_user(F.col("user_id")) & F.col("job_id").isNotNull()).dropDuplicates(["click_id"]).select(
        "user_id", "job_id", F.col("clicked_at").alias("ts"), F.struct("click_id", "clicked_at", "request_id").alias("click"))
    order = Window.partitionBy("user_id", "job_id").orderBy(
        "ts", F.col("click").isNull(), "click.click_id").rowsBetween(Window.unboundedPreceding, 0)
    both = applied.unionByName(clicked, allowMissingColumns=True)
    credited = both.withColumn("click", F.last("click", ignorenulls=True).over(order)).where("seq is not null")
    source = F.when(F.col("click").isNull(), "none").when(F.col("click.request_id").isNull(), "feed").otherwise("search")
    rows = credited.select("seq", "user_id", "job_id", "ts", source.alias("source"), "click.click_id", "click.clicked_at", "click.request_id")
    return rows.join(requests.select("request_id", "keyword"), "request_id", "left").select(*rows.columns, "keyword")

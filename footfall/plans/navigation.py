"""Website navigation analysis and identity resolution for accounts that share IP addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lag, lead, lit, struct

from footfall.functions.predicates import all_not_null, is_page_request, is_signed_in
from footfall.functions.times import is_within_interval, epoch_ms, floor_to
from footfall.operators.graphs import (
    Graph,
    connected_components,
    pagerank,
    shortest_paths,
)
from footfall.operators.joins import aggregate_with_details
from footfall.operators.sequences import SESSION_GAP, count_transitions
from footfall.sources.scratch import materialize
from footfall.sources.tables import ACCESS_EVENTS
from footfall.sql_fragments import pages_sql

HOME_PAGE = "/"


def count_landings_and_exits(
    requests: DataFrame, gap_ms: int = SESSION_GAP
) -> DataFrame:
    """Count requests, sessions, landings, exits and bounces per page.

    A session (visit) is an IP's deduplicated page requests up to an inactivity gap of more than ``gap_ms``.
    A time bucket of that length cannot contain such a gap, so sessionization needs only one summary row
    per bucket. This avoids sorting all requests of a skewed IP, such as a busy proxy, in a single task.
    """
    hits = (
        requests.filter(is_page_request("ip"))
        .select("ip", "event_time", "url")
        .distinct()
    )
    hits = hits.withColumn("stretch", floor_to(epoch_ms(), gap_ms))
    request = struct("event_time", "url")
    ip_window = Window.partitionBy("ip").orderBy("stretch")
    same_session = is_within_interval(
        lag("last.event_time").over(ip_window), "first.event_time", gap_ms
    )
    buckets = materialize(
        hits.groupBy("ip", "stretch")
        .agg(F.min(request).alias("first"), F.max(request).alias("last"))
        .withColumn("begins", ~coalesce(same_session, lit(False)))
        .withColumns(
            {
                "ends": lead("begins", 1, True).over(ip_window),
                "visit": count_if("begins").over(ip_window),
            }
        ),
        "visit-stretches",
    )
    session_pages = (
        hits.join(buckets.select("ip", "stretch", "visit"), ["ip", "stretch"])
        .groupBy("ip", "visit", "url")
        .agg(count("*").alias("requests"))
        .select("url", "requests")
    )
    is_bounce = col("ends") & (col("first") == col("last"))
    landings = buckets.filter("begins").select(
        "first.url", "begins", is_bounce.alias("is_bounce")
    )
    exits = buckets.filter("ends").select("last.url", "ends")
    return (
        session_pages.unionByName(landings, allowMissingColumns=True)
        .unionByName(exits, allowMissingColumns=True)
        .groupBy("url")
        .agg(
            F.sum("requests").alias("requests"),
            count("requests").alias("visits"),
            count_if("begins").alias("landings"),
            count_if("ends").alias("exits"),
            count_if("is_bounce").alias("bounces"),
        )
    )


def landing_and_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count session landings, exits and bounces per page."""
    return count_landings_and_exits(ACCESS_EVENTS.read(spark, data_dir))


LANDING_AND_EXIT_PAGES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER path + INTERVAL 30 MINUTE, true) AS begins,
           coalesce(event_time < lead(event_time) OVER path - INTERVAL 30 MINUTE, true) AS ends
    FROM (SELECT DISTINCT ip, event_time, url FROM ({pages_sql("ip")}))
    WINDOW path AS (PARTITION BY ip ORDER BY event_time, url)
)
SELECT url, count(*) AS requests, count(DISTINCT (ip, visit)) AS visits, count(*) FILTER (begins) AS landings,
       count(*) FILTER (ends) AS exits, count(*) FILTER (begins AND ends) AS bounces
FROM (SELECT *, count(*) FILTER (begins) OVER (PARTITION BY ip ORDER BY event_time, url) AS visit FROM marked)
GROUP BY url
"""


def build_navigation_graph(requests: DataFrame, gap_ms: int = SESSION_GAP) -> Graph:
    """Build a graph of all requested pages, with edges weighted by the number of direct same-IP transitions."""
    page_requests = requests.filter(is_page_request("ip"))
    return Graph.build(
        page_requests.select("url"),
        count_transitions(page_requests, "ip", "url", gap_ms),
    )


def url_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank on the navigation graph rather than by raw request count."""
    return pagerank(build_navigation_graph(ACCESS_EVENTS.read(spark, data_dir))).toDF(
        "url", "moves_in", "score"
    )


def url_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page, using observed transitions."""
    graph = build_navigation_graph(ACCESS_EVENTS.read(spark, data_dir))
    return shortest_paths(graph, HOME_PAGE).toDF("url", "click_depth", "via_url")


def group_linked_accounts(requests: DataFrame) -> DataFrame:
    """Group accounts into connected components, where accounts that share an IP are connected.

    The group ID is the component's minimum ``user_id``. Accounts are linked to the minimum ``user_id`` of
    each of their IPs rather than pairwise, so a proxy adds only one edge per account.
    """
    logins = materialize(
        requests.filter(is_signed_in()).select("user_id", "ip").distinct(), "logins"
    )
    edges = aggregate_with_details(
        logins.filter(all_not_null("ip")),
        ["ip"],
        lit(True),
        ["user_id"],
        first=F.min("user_id"),
    )
    components = connected_components(edges.select("user_id", "first")).toDF(
        "user_id", "leader"
    )

    # Count each IP once, under its minimum user_id. All accounts on an IP belong to the same group.
    min_user_per_ip = (
        logins.filter(all_not_null("ip"))
        .groupBy("ip")
        .agg(F.min("user_id").alias("user_id"))
    )
    accounts = logins.select("user_id").unionByName(
        min_user_per_ip, allowMissingColumns=True
    )
    members = materialize(
        accounts.groupBy("user_id")
        .agg(count("ip").alias("addresses"))
        .join(components, "user_id", "left")
        .select("user_id", coalesce("leader", "user_id").alias("leader"), "addresses"),
        "group-members",
    )
    with_group_stats = aggregate_with_details(
        members,
        ["leader"],
        lit(True),
        ["user_id"],
        group_id=F.min("user_id"),
        group_accounts=count("*"),
        group_addresses=F.sum("addresses"),
    )
    return with_group_stats.select(
        "user_id", "group_id", "group_accounts", "group_addresses"
    )


def visitor_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts by shared IPs to show where IP-based and account-based visitor counts differ."""
    return group_linked_accounts(ACCESS_EVENTS.read(spark, data_dir))

"""User roles, distributor access and logins.

``users(user_code, territory_code, zone_code, claim_territory, deleted)``,
``members(user_code, group_code)``, ``groups(group_code, group_name)``,
``mapping(user_id, level_id, code)`` and ``hierarchy(dist_id,
territory_code, region_code, zone_code, territory_name, region_name,
zone_name)`` are not part of the landed feeds and are passed in.  Logins are
read from the landed ``events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.codes import norm
from tradeflow.operators.audit_logs import open_sessions
from tradeflow.sources.tables import load


def live_users(users: DataFrame) -> DataFrame:
    """Users not marked deleted (the flag reads Y after clean-up)."""
    return users.where(F.coalesce(norm("deleted"), F.lit("N")) != "Y")


def users_in_role(users: DataFrame, members: DataFrame, groups: DataFrame, group_name: str,
                  territory=None, zone=None) -> DataFrame:
    """Live users of a named role, optionally in one territory or zone."""
    g = groups.where(norm("group_name") == group_name.strip().upper()).select("group_code")
    m = members.join(g, "group_code", "left_semi").select("user_code").distinct()
    u = live_users(users).join(m, "user_code", "left_semi")
    if territory is not None:
        u = u.where(F.col("territory_code") == territory)
    if zone is not None:
        u = u.where(F.col("zone_code") == zone)
    return u


def roles_of_user(members: DataFrame, groups: DataFrame, user_code) -> DataFrame:
    """The roles (groups) a user belongs to."""
    return groups.join(members.where(F.col("user_code") == user_code).select("group_code"), "group_code",
                       "left_semi")


def territory_mismatch(users: DataFrame) -> DataFrame:
    """Live users whose sales territory and claim territory differ."""
    return live_users(users).where(~F.col("territory_code").eqNullSafe(F.col("claim_territory")))


def user_access_report(mapping: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Each user's distributor through a territory, region or zone code.

    A territory match comes first; a region match, and then a zone match,
    override it, but only for mapping rows above level 0.  Each lookup is
    reduced to one distributor per code (the lowest id), so no mapping row
    is multiplied.
    """
    def first_dist(code_col):
        return hierarchy.groupBy(F.col(code_col).alias("_code")).agg(F.min("dist_id").alias(f"_{code_col}"))
    t, r, z = first_dist("territory_code"), first_dist("region_code"), first_dist("zone_code")
    j = (mapping.join(t, mapping["code"] == t["_code"], "left").drop("_code")
         .join(r, mapping["code"] == r["_code"], "left").drop("_code")
         .join(z, mapping["code"] == z["_code"], "left").drop("_code"))
    above = F.col("level_id") > 0
    dist = F.coalesce(F.when(above, F.col("_zone_code")), F.when(above, F.col("_region_code")),
                      F.col("_territory_code"))
    j = j.withColumn("dist_id", dist).where(F.col("dist_id").isNotNull())
    names = hierarchy.groupBy("dist_id").agg(F.min("region_name").alias("region"), F.min("zone_name").alias("zone"),
                                             F.min("territory_name").alias("territory"))
    return (j.join(names, "dist_id", "left")
            .select("user_id", "level_id", "code", "dist_id", "region", "zone", "territory").distinct())


def client_sessions(events: DataFrame, idle: str) -> DataFrame:
    """Sessions of each user and client: runs of events without a pause of ``idle``, after which the session closes."""
    client = F.get_json_object("props", "$.k")
    spans = events.where("user_id IS NOT NULL AND ts IS NOT NULL").groupBy(
        F.col("user_id").alias("login"), client.alias("client"), F.session_window("ts", idle).alias("span")).agg(
        F.count("*").alias("events"))
    return spans.select("login", "client", F.col("span.start").alias("start_ts"), F.col("span.end").alias("end_ts"), "events")


def login_session_limit(spark: SparkSession, base: str, limit: int = 3, idle: str = "12 hours") -> DataFrame:
    """Sessions that began while their login already held ``limit`` others open.

    A session belongs to one client of a user and stays open for ``idle``
    after its last event.  Nothing is blocked: every session counts for the ones after it.
    """
    return open_sessions(client_sessions(load(spark, base, "events"), idle)).where(F.col("open_sessions") > limit)


LOGIN_SESSION_LIMIT_SQL = """
WITH e AS (SELECT user_id AS login, props ->> '$.k' AS client, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
g AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY login, client ORDER BY ts) > INTERVAL 12 HOUR, true) AS opens FROM e),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY login, client ORDER BY ts ROWS UNBOUNDED PRECEDING) AS nth FROM g),
s AS (SELECT login, client, min(ts) AS start_ts, max(ts) + INTERVAL 12 HOUR AS end_ts, count(*) AS events
      FROM n GROUP BY login, client, nth)
SELECT a.login, a.start_ts, a.client, a.end_ts, a.events, count(*) AS open_sessions
FROM s a JOIN s b ON b.login = a.login AND b.start_ts <= a.start_ts AND b.end_ts > a.start_ts
GROUP BY ALL HAVING count(*) > 3
"""

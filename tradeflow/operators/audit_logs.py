"""Audit logs: schema-change events, concurrent sessions and job run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DDL_PATHS = {  # audit column -> path in the event document
    "event_type": "/EVENT_INSTANCE/EventType", "post_time": "/EVENT_INSTANCE/PostTime",
    "login_name": "/EVENT_INSTANCE/LoginName", "database_name": "/EVENT_INSTANCE/DatabaseName",
    "schema_name": "/EVENT_INSTANCE/SchemaName", "object_name": "/EVENT_INSTANCE/ObjectName",
    "object_type": "/EVENT_INSTANCE/ObjectType", "command": "/EVENT_INSTANCE/TSQLCommand",
}
DDL_KINDS = ("CREATE", "ALTER", "DROP")


def ddl_event_log(events: DataFrame, xml_col: str = "xml") -> DataFrame:
    """Create, alter and drop events turned into audit rows (event type, object, time, command)."""
    cols = [F.xpath_string(F.col(xml_col), F.lit(p)).alias(c) for c, p in DDL_PATHS.items()]
    out = events.select(*[c for c in events.columns if c != xml_col], *cols)
    out = out.withColumn("post_time", F.try_to_timestamp(F.nullif(F.col("post_time"), F.lit(""))))
    kind = F.split(F.col("event_type"), "_").getItem(0)
    return out.where(kind.isin(*DDL_KINDS)).withColumn("action", kind)


def open_sessions(sessions: DataFrame, login: str = "login", start: str = "start_ts", end: str = "end_ts") -> DataFrame:
    """``sessions`` with ``open_sessions``: how many the login held open when each began, the new one included.

    A sweep over starts (+1) and ends (-1), cut into days: each day begins with
    what the days before it left open, so a busy login spreads over as many
    tasks as it has days.  A missing end means still open.  At one instant
    ends come first, and sessions that begin together count each other.
    """
    moves = (sessions.select(login, F.col(start).alias("_t"), F.lit(1).alias("_d"))
             .unionByName(sessions.where(F.col(end).isNotNull()).select(login, F.col(end).alias("_t"), F.lit(-1).alias("_d")))
             .groupBy(login, "_t", "_d").agg(F.sum("_d").alias("_n")).withColumn("_day", F.to_date("_t")))
    earlier = Window.partitionBy(login).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = (moves.groupBy(login, "_day").agg(F.sum("_n").alias("_net"))
               .select(login, "_day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried")))
    within = Window.partitionBy(login, "_day").orderBy("_t", "_d").rowsBetween(Window.unboundedPreceding, 0)
    held = (moves.withColumn("_sum", F.sum("_n").over(within)).where("_d = 1").join(carried, [login, "_day"])
            .select(F.col(login), F.col("_t").alias(start), (F.col("_sum") + F.col("_carried")).alias("open_sessions")))
    return sessions.join(held, [login, start])


def session_limit(sessions: DataFrame, limit: int = 3, login: str = "login", start: str = "start_ts",
                  end: str = "end_ts") -> DataFrame:
    """Logins that held more than ``limit`` sessions open at the same time, with their peak."""
    return (open_sessions(sessions, login, start, end).groupBy(login).agg(F.max("open_sessions").alias("peak_sessions"))
            .where(F.col("peak_sessions") > limit))


def run_history(runs: DataFrame, job: str = "job", ts: str = "finished_at") -> tuple[DataFrame, DataFrame]:
    """Runs per job and day, and the latest run of each job."""
    per_day = runs.groupBy(job, F.to_date(ts).alias("run_date")).agg(F.count("*").alias("runs"),
                                                                     F.max(ts).alias("last_finished"))
    latest = runs.groupBy(job).agg(F.max_by(F.struct(*runs.columns), ts).alias("_r")).select("_r.*")
    return per_day, latest

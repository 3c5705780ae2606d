"""Looking back: how far groups were behind, which plan an account had, and what a group without commits still has to read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logcursor.functions import account_name, no_time_set
from logcursor.functions.json import is_object, strict_json, string_field
from logcursor.operators.joins import bounded_broadcast
from logcursor.operators.positions import valid_commits
from logcursor.operators.records import distinct_offsets, latest_facts
from logcursor.operators.sequence import with_neighbour, with_prefix
from logcursor.plans.streams import Workspace
from logcursor.schema import GROUP_PARTITION, PARTITION_KEY
from logcursor.sinks.commits import CommitLog
from logcursor.sources import LogTables
from logcursor.workspace import cut_lineage

EPOCH = "DATE '1970-01-01'"


def hour_number(time: str) -> Column:
    """Hours since 1970 of a ``timestamp_ntz``, whatever the session's time zone."""
    return F.expr(f"datediff(CAST({time} AS DATE), {EPOCH}) * 24L + hour({time})")


def hour_start(number: str) -> Column:
    """The time at which the hour of ``hour_number`` begins."""
    day = F.expr(f"date_add({EPOCH}, CAST(floor({number} / 24) AS INT))")
    return F.make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day), F.expr(f"CAST(pmod({number}, 24) AS INT)"), F.lit(0), F.lit(0))


def fill_hours(changes: DataFrame, keys: list[str], state: str, last: int) -> DataFrame:
    """The greatest ``state`` so far for every hour from a key's first one to ``last``.

    ``changes`` has one row per key and hour in which something happened; each
    row is repeated for the hours up to the next one.
    """
    in_order = Window.partitionBy(*keys).orderBy("hour")
    until = F.coalesce(F.lead("hour").over(in_order) - 1, F.lit(last))
    running = changes.select(*keys, "hour", F.max(state).over(in_order).alias(state), until.alias("until"))
    return running.select(*keys, F.explode(F.sequence("hour", "until")).alias("hour"), state)


def lag_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many offsets each group was behind at the end of every hour of the commit history.

    Both sides are reduced to one row per partition and hour before anything is
    put in order, so the work beyond the first aggregation grows with the hours
    covered and not with the log. A group's partition appears from its first
    commit on. Records without a time cannot be placed and do not count.
    """
    t = LogTables(spark, base_dir)
    commits = valid_commits(t.commits).withColumn("hour", hour_number("committed_at"))
    first, last = commits.agg(F.min("hour"), F.max("hour")).first()
    if first is None:
        first, last = 0, 0
    latest = commits.groupBy(*GROUP_PARTITION, "hour").agg(F.max(F.struct("commit_seq", "next_offset")).alias("commit"))
    positions = fill_hours(latest, GROUP_PARTITION, "commit", last)
    # What came before the first hour counts as its start.
    stamped = t.log.where(~no_time_set("timestamp")).select(*PARTITION_KEY, "offset", F.greatest(hour_number("timestamp"), F.lit(first)).alias("hour"))
    ends = stamped.where(F.col("hour") <= last).groupBy(*PARTITION_KEY, "hour").agg((F.max("offset") + 1).alias("log_end"))
    joined = positions.join(fill_hours(ends, PARTITION_KEY, "log_end", last), [*PARTITION_KEY, "hour"], "left")
    position, end = F.col("commit.next_offset"), F.coalesce("log_end", F.lit(0).cast("long"))
    return joined.select(
        *GROUP_PARTITION, hour_start("hour").alias("hour"), position.alias("position"), end.alias("log_end"), F.greatest(end - position, F.lit(0).cast("long")).alias("lag")
    )


def account_plan_history(spark: SparkSession, base_dir: str, topic: str = "account-events") -> DataFrame:
    """From which record until which record each account had which plan.

    A record with a plan sets it, a record without a value (a tombstone) ends
    it, and all others leave it as it is. ``until_offset`` is NULL while a plan
    holds. Payloads are reduced to the plan before any shuffle, and accounts with
    very many records are handled in blocks of offsets.
    """
    log = LogTables(spark, base_dir).log.where(F.col("topic") == topic)
    json = strict_json(F.col("value"))
    facts = {
        "account": account_name("key"),
        "plan": F.when(is_object(json), string_field(json, "plan")),
        "ended": F.col("value").isNull(),
        "time": F.col("timestamp"),
    }
    events = latest_facts(log, facts, ("value", "key")).where("account IS NOT NULL AND (plan IS NOT NULL OR ended)")
    keys = ["partition", "account"]
    after = with_neighbour(events.select(*keys, "offset", "plan", "time"), keys, "offset", ["plan"])
    changes = cut_lineage(after.where(~F.col("plan").eqNullSafe(F.col("prev_plan"))).select(*keys, "offset", "plan", "time"))
    periods = with_neighbour(changes, keys, "offset", ["offset"], "next").where("plan IS NOT NULL")
    return periods.select(*keys, "plan", F.col("offset").alias("from_offset"), F.col("time").alias("from_time"), F.col("next_offset").alias("until_offset"))


#: Lies past every offset.
LOG_END = 1 << 60


def records_beside(log: DataFrame, asked: DataFrame) -> DataFrame:
    """For each partition and offset ``at``: how many records lie below it (``n_below``), and the nearest on either side.

    ``below`` is the last record under ``at``, ``above`` the first one from it
    on. Records and questions are put in one order, forwards and backwards, so
    the log is never multiplied by the number of questions.
    """
    record = log.select(*PARTITION_KEY, (F.col("offset") * 2 + 1).alias("place"), F.col("offset").alias("record"))
    query = asked.select(*PARTITION_KEY, (F.col("at") * 2).alias("place"), F.lit(None).cast("long").alias("record")).distinct()
    rows = record.unionByName(query)
    found = F.col("record").isNotNull().cast("long")
    forwards = with_prefix(rows, PARTITION_KEY, "place", [("n_below", "sum", found, False), ("below", "max", F.col("record"), False)])
    turned = rows.withColumn("place", -F.col("place"))
    backwards = with_prefix(turned, PARTITION_KEY, "place", [("above", "max", -F.col("record"), False)])
    at = F.expr("abs(place) div 2").alias("at")
    one = forwards.where("record IS NULL").select(*PARTITION_KEY, at, "n_below", "below")
    other = backwards.where("record IS NULL").select(*PARTITION_KEY, at, (-F.col("above")).alias("above"))
    return one.join(other, [*PARTITION_KEY, "at"])


def done_offsets(t: LogTables) -> DataFrame:
    """What each group has dealt with: acknowledged offsets, or delivered ones on partitions that it never acknowledges."""
    acked = t.acks.select(*GROUP_PARTITION, "offset").distinct()
    acknowledging = cut_lineage(t.acks.select(*GROUP_PARTITION).distinct())
    delivered = t.deliveries.select(*GROUP_PARTITION, "offset").join(bounded_broadcast(acknowledging, acknowledging.count()), GROUP_PARTITION, "left_anti")
    return acked.unionByName(delivered.distinct())


def recovery_plan(spark: SparkSession, base_dir: str, commits_dir: str | None = None) -> DataFrame:
    """What every group still has to read after the commit log was lost, and a new commit log to go on from.

    Each row is a stretch of records that the group has not dealt with:
    ``after_commit`` tells the normal backlog from a hole that must be read again
    to skip nothing. The new log, in ``commits_dir`` or a folder of this run,
    puts each group after the last record it has dealt with. What lies before a
    group's first such record came before the group.
    """
    t = LogTables(spark, base_dir)
    done = cut_lineage(done_offsets(t))
    commits = CommitLog(spark, commits_dir or Workspace(spark, "recovery")("commits"))
    commits.append(done.groupBy(*GROUP_PARTITION).agg((F.max("offset") + 1).alias("next_offset")), metadata="recovered", return_rows=False)
    following = with_neighbour(done, GROUP_PARTITION, "offset", ["offset"], "next")
    gaps = following.select(*GROUP_PARTITION, (F.col("offset") + 1).alias("start"), F.coalesce("next_offset", F.lit(LOG_END)).alias("stop")).where("start < stop")
    gaps = cut_lineage(gaps)
    beside = cut_lineage(records_beside(distinct_offsets(t.log), gaps.select(*PARTITION_KEY, F.explode(F.array("start", "stop")).alias("at"))))
    first = beside.select(*PARTITION_KEY, F.col("at").alias("start"), F.col("n_below").alias("n_before"), F.col("above").alias("from_offset"))
    end = beside.select(*PARTITION_KEY, F.col("at").alias("stop"), "n_below", (F.col("below") + 1).alias("until_offset"))
    runs = gaps.join(first, [*PARTITION_KEY, "start"]).join(end, [*PARTITION_KEY, "stop"]).withColumn("n_records", F.col("n_below") - F.col("n_before"))
    return runs.where("n_records > 0").select(*GROUP_PARTITION, "from_offset", "until_offset", "n_records", (F.col("stop") == LOG_END).alias("after_commit"))


LAG_HISTORY_SQL = """WITH c AS (SELECT DISTINCT group_id, topic, "partition", commit_seq, next_offset, committed_at FROM commits WHERE next_offset >= 0),
h AS (SELECT unnest(generate_series((SELECT date_trunc('hour', min(committed_at)) FROM c), (SELECT max(committed_at) FROM c), INTERVAL 1 HOUR)) AS hour),
p AS (SELECT group_id, topic, "partition", hour, arg_max(next_offset, commit_seq) AS position
      FROM h JOIN c ON committed_at < hour + INTERVAL 1 HOUR GROUP BY ALL),
e AS (SELECT topic, "partition", hour, max("offset") + 1 AS log_end
      FROM h JOIN log_records ON "timestamp" < hour + INTERVAL 1 HOUR AND "timestamp" <> TIMESTAMP '1969-12-31 23:59:59.999' GROUP BY ALL)
SELECT group_id, topic, "partition", hour, position, coalesce(log_end, 0) AS log_end, greatest(coalesce(log_end, 0) - position, 0) AS lag
FROM p LEFT JOIN e USING (topic, "partition", hour)"""

ACCOUNT_PLAN_HISTORY_SQL = r"""WITH rec AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY "timestamp" DESC, value DESC NULLS LAST, key DESC NULLS LAST) AS rn
                   FROM log_records WHERE topic = 'account-events') WHERE rn = 1 AND key IS NOT NULL),
txt AS (SELECT "partition", "offset", "timestamp", lower(regexp_replace(decode(key), '\s+$', '')) AS account, value IS NULL AS ended,
               CASE WHEN left(decode(value), 1) = '{' AND json_valid(decode(value)) THEN decode(value)::JSON END AS j FROM rec),
ev AS (SELECT * EXCLUDE (j), CASE WHEN json_type(j, '$.plan') = 'VARCHAR' THEN j->>'plan' END AS plan FROM txt),
ch AS (SELECT *, lag(plan) OVER (PARTITION BY "partition", account ORDER BY "offset") AS before FROM ev WHERE ended OR plan IS NOT NULL),
pe AS (SELECT *, lead("offset") OVER (PARTITION BY "partition", account ORDER BY "offset") AS until_offset FROM ch WHERE plan IS DISTINCT FROM before)
SELECT "partition", account, plan, "offset" AS from_offset, "timestamp" AS from_time, until_offset FROM pe WHERE plan IS NOT NULL"""

RECOVERY_PLAN_SQL = """WITH a AS (SELECT DISTINCT group_id, topic, "partition", "offset" FROM acks),
d AS (SELECT * FROM a UNION ALL
      SELECT DISTINCT group_id, topic, "partition", "offset" FROM deliveries ANTI JOIN a USING (group_id, topic, "partition")),
b AS (SELECT group_id, topic, "partition", min("offset") AS lo, max("offset") AS hi FROM d GROUP BY ALL),
l AS (SELECT DISTINCT topic, "partition", "offset" FROM log_records),
u AS (SELECT group_id, topic, "partition", "offset", 0 AS done FROM b JOIN l USING (topic, "partition")
      WHERE "offset" > lo AND (group_id, topic, "partition", "offset") NOT IN (SELECT (group_id, topic, "partition", "offset") FROM d)
      UNION ALL SELECT *, 1 FROM d),
r AS (SELECT *, sum(done) OVER (PARTITION BY group_id, topic, "partition" ORDER BY "offset") AS run FROM u)
SELECT group_id, topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset, count(*) AS n_records, min("offset") > any_value(hi) AS after_commit
FROM r JOIN b USING (group_id, topic, "partition") WHERE done = 0 GROUP BY group_id, topic, "partition", run"""

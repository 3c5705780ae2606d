"""Streaming jobs that keep a ledger: results and progress are saved together, and no order is assumed.

See ``streaming.ledger``. Records may arrive in any order, repeatedly, or again
in a later version; the final result is that of one batch over the whole log.
Passing ``work_dir`` of an earlier run resumes it, with its checkpoint or, given
``checkpoint_dir``, a new one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logcursor.functions.json import computed_once, is_object, number_field, strict_json, string_field
from logcursor.operators.handlers import apply_in_order
from logcursor.operators.joins import bounded_broadcast
from logcursor.plans.streams import Workspace, run_commit_log
from logcursor.schema import ADDRESS
from logcursor.sinks.commits import CommitLog
from logcursor.sources import LogTables
from logcursor.streaming.ledger import RECORD, LedgerRunner
from logcursor.streaming.runner import GroupPositions, run_stream

ADDRESS_FIELDS = [RECORD[c] for c in ADDRESS]
DENIED_SCHEMA = T.StructType([*ADDRESS_FIELDS, *(T.StructField(c, T.StringType()) for c in ("actor", "action", "src"))])


def denied_actions(records: Iterator) -> Iterator[tuple]:
    """Records of an audit trail, made of ``name=value`` words, whose result is ``denied``."""
    for record in records:
        fields: dict[str, str] = {}
        for word in bytes(record.value or b"").decode("utf-8", "replace").split(" "):
            name, sign, value = word.partition("=")
            if sign:
                fields.setdefault(name, value)
        if fields.get("result") == "denied":
            yield (record.topic, record.partition, record.offset, fields.get("actor"), fields.get("action"), fields.get("src"))


def custom_logic_stream(
    spark: SparkSession,
    base_dir: str,
    group: str = "audit-mirror",
    stream: DataFrame | None = None,
    logic: Callable[[Iterator], Iterable[tuple]] = denied_actions,
    output: T.StructType = DENIED_SCHEMA,
    max_files_per_trigger: int | None = None,
    commits_dir: str | None = None,
    work_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Run ``logic`` over each partition's new records, in offset order, and return all rows it has given so far.

    ``stream`` is any stream with the log's columns; by default the folder's
    landed log. The first run starts each declared partition of the group's
    topics at its commit, or at its first record; a later run with the same
    ``work_dir`` handles what is new. Each batch saves its rows, then one commit
    per partition that had records.

    ``logic`` gets an iterator over one partition's records of a batch and gives
    tuples of ``output``. If ``output`` has the columns topic, partition and
    offset, the rows of a record are replaced when a later version of it
    arrives; otherwise such a record only adds rows.
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "custom-logic", root=work_dir)
    log = run_commit_log(t, ws, commits_dir)
    start = ws.once("start", GroupPositions(spark, group, log, t.groups).start)
    positions = GroupPositions(spark, group, log, t.groups, start, declared=lambda: t.partitions)
    runner = LedgerRunner(positions, ws("ledger"), lambda records: {"results": apply_in_order(records, logic, output)})
    source = positions.readable(stream if stream is not None else t.stream_log(max_files_per_trigger))
    run_stream(source.select(*RECORD.fieldNames()), runner, checkpoint_dir or ws("checkpoint"))
    results = runner.read("results", output)
    if set(ADDRESS) <= set(output.fieldNames()):
        # Records that were replaced are few; what earlier batches gave for them no longer counts.
        replaced = runner.handled().where("replaces").groupBy(*ADDRESS).agg(F.max("n").alias("_since"))
        results = results.join(bounded_broadcast(replaced, replaced.count()), ADDRESS, "left").where("_since IS NULL OR n >= _since")
    return results.select(*output.fieldNames())


USAGE_SCHEMA = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("n_readings", T.LongType()),
        T.StructField("kwh", T.DoubleType()),
    ]
)
REJECTED_SCHEMA = T.StructType([*ADDRESS_FIELDS, T.StructField("reason", T.StringType())])


def meter_reading(value: Column, timestamp: Column) -> Column:
    """``device``, ``day`` and ``kwh`` of a reading, or only the ``reason`` why a payload is none. Payloads are parsed once."""

    def checked(found: Column) -> Column:
        reason = (
            F.when(value.isNull(), "no value")
            .when(found["device"].isNull(), F.when(is_object(found["json"]), "no device").otherwise("not a JSON object"))
            .when(found["kwh"].isNull(), "no reading")
        )
        return computed_once(reason, lambda r: F.struct(*[F.when(r.isNull(), c).alias(n) for n, c in fields(found).items()], r.alias("reason")))

    def fields(found: Column) -> dict[str, Column]:
        return {"device": found["device"], "day": timestamp.cast("date"), "kwh": found["kwh"]}

    def parsed(json: Column) -> Column:
        return F.struct(json.alias("json"), string_field(json, "dev").alias("device"), number_field(json, "kwh").alias("kwh"))

    return computed_once(computed_once(strict_json(value), parsed), checked)


def usage_tables(records: DataFrame) -> dict[str, DataFrame]:
    """What a batch adds to the daily totals, and which of its records are rejected.

    A later version of a record takes back what the earlier one has added; a
    rejection is taken back by a row without a reason.
    """
    new = records.select(*ADDRESS, meter_reading(F.col("value"), F.col("timestamp")).alias("r"), F.lit(1).alias("sign"))
    old = records.where("replaces").select(*ADDRESS, meter_reading(F.col("old_value"), F.col("old_timestamp")).alias("r"), F.lit(-1).alias("sign"))
    totals = (
        new.unionByName(old)
        .groupBy("r.device", "r.day")
        .agg(F.sum("sign").alias("n_readings"), F.sum(F.col("sign") * F.col("r.kwh")).alias("kwh"), F.count("r.kwh").alias("_valid"))
        # Rejected records have no device. Left out any earlier, every payload would be parsed again to find them.
        .where("_valid > 0")
        .drop("_valid")
    )
    rejected = records.select(*ADDRESS, "replaces", meter_reading(F.col("value"), F.col("timestamp"))["reason"].alias("reason"))
    return {"totals": totals, "rejected": rejected.where("reason IS NOT NULL OR replaces").drop("replaces")}


def daily_usage_runner(spark: SparkSession, ws: Workspace, topic: str) -> LedgerRunner:
    group = "daily-usage"
    subscription = spark.createDataFrame([(group, topic)], "group_id string, topic string")
    from_the_beginning = spark.createDataFrame([], "group_id string, topic string, partition int, start_offset long, start_seq long")
    positions = GroupPositions(spark, group, CommitLog(spark, ws("commits")), subscription, from_the_beginning)
    return LedgerRunner(positions, ws("ledger"), usage_tables)


def daily_usage_stream(
    spark: SparkSession,
    base_dir: str,
    topic: str = "meter-readings",
    max_files_per_trigger: int | None = None,
    work_dir: str | None = None,
    checkpoint_dir: str | None = None,
) -> DataFrame:
    """Stream meter readings into daily energy totals per device.

    Each batch saves what it adds to the totals together with its progress, so
    that a crash, a replay or a lost checkpoint neither loses a reading nor
    counts it twice. Records that are no readings are saved with the reason
    (``rejected_readings``).
    """
    t = LogTables(spark, base_dir)
    ws = Workspace(spark, "daily-usage", root=work_dir)
    runner = daily_usage_runner(spark, ws, topic)
    run_stream(t.stream_log(max_files_per_trigger).where(F.col("topic") == topic).select(*RECORD.fieldNames()), runner, checkpoint_dir or ws("checkpoint"))
    totals = runner.read("totals", USAGE_SCHEMA).groupBy("device", "day")
    return totals.agg(F.sum("n_readings").alias("n_readings"), F.sum("kwh").alias("kwh")).where("n_readings > 0")


def rejected_readings(spark: SparkSession, work_dir: str, topic: str = "meter-readings") -> DataFrame:
    """Address and reason of every record that a daily usage job in ``work_dir`` has rejected."""
    runner = daily_usage_runner(spark, Workspace(spark, "daily-usage", root=work_dir), topic)
    last = runner.read("rejected", REJECTED_SCHEMA).groupBy(*ADDRESS).agg(F.max_by("reason", "n").alias("reason"))
    return last.where("reason IS NOT NULL")


# Readings per device and day; JSON payloads are checked by the SQL engine's own parser.
DAILY_USAGE_SQL = """WITH rec AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "timestamp" DESC, value DESC NULLS LAST) AS rn
        FROM log_records WHERE topic = 'meter-readings') WHERE rn = 1),
txt AS (SELECT "timestamp", CASE WHEN json_valid(try_cast(decode(value) AS VARCHAR)) THEN decode(value)::JSON END AS j
        FROM rec WHERE value IS NOT NULL AND left(decode(value), 1) = '{')
SELECT j->>'dev' AS device, CAST("timestamp" AS DATE) AS day, count(*) AS n_readings, sum(CAST(j->>'kwh' AS DOUBLE)) AS kwh
FROM txt
WHERE json_type(j, '$.dev') = 'VARCHAR' AND json_type(j, '$.kwh') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
GROUP BY ALL"""

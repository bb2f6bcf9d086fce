"""Alerts: raising, numbering, applying analyst actions and reporting.

Alerts are a table, analyst actions an append-only log. The current state of
every alert is one aggregation of the log (latest valid status, latest non-empty
note) joined onto the alerts, so applying a whole day of updates is one job and
replaying the log gives the same state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhawk.functions import hours_between, risk_level
from ledgerhawk.operators.ordering import exact_quantile, group_medians, rank_rows
from ledgerhawk.sources.sinks import checkpointed, folder_exists

STATUSES = ["open", "investigating", "confirmed_fraud", "false_positive", "dismissed"]
OPEN_STATUSES = ["open", "investigating"]
ALERT_ID_FORMAT = "ALT-%06d"
DEFAULT_ALERT_THRESHOLD = 0.5

ALERT_COLUMNS = ["alert_id", "transaction_id", "risk_level", "hybrid_score", "created_at", "status",
                 "analyst_notes"]


def generate_alerts(scored: DataFrame, threshold: float = DEFAULT_ALERT_THRESHOLD,
                    created_at: str = "scored_at", first_number: int = 1,
                    order_cols: list | None = None) -> DataFrame:
    """One open alert per row with hybrid_score >= threshold, numbered gaplessly.

    Numbers follow (created_at, transaction_id) unless ``order_cols`` is given and
    start at ``first_number``; the alert id is 'ALT-' and at least six digits.
    """
    hits = scored.where(F.col("hybrid_score") >= F.lit(threshold))
    order = order_cols or [created_at, "transaction_id"]
    ranked = rank_rows(hits, order, out="__n")
    number = F.col("__n") + F.lit(first_number)
    return ranked.select(
        F.format_string(ALERT_ID_FORMAT, number).alias("alert_id"),
        "transaction_id",
        risk_level("hybrid_score").alias("risk_level"),
        "hybrid_score",
        F.col(created_at).alias("created_at"),
        F.lit("open").alias("status"),
        F.lit("").alias("analyst_notes"),
        number.cast("long").alias("alert_number"),
    )


ALERT_TABLE_SCHEMA = ("alert_id string, transaction_id string, risk_level string, hybrid_score double, created_at timestamp_ntz, "
                      "status string, analyst_notes string, alert_number long, run string")


def read_alert_table(spark: SparkSession, path: str) -> DataFrame:
    """All alerts that :func:`append_alerts` has stored under ``path``; none if it never ran."""
    if not folder_exists(spark, path):
        return spark.createDataFrame([], ALERT_TABLE_SCHEMA)
    return spark.read.schema(ALERT_TABLE_SCHEMA).parquet(path)


def append_alerts(scored: DataFrame, path: str, run: str, threshold: float = DEFAULT_ALERT_THRESHOLD,
                  created_at: str = "scored_at") -> DataFrame:
    """Add the alerts of one batch run to the table under ``path`` and return the whole table.

    Numbering continues from the stored alerts. A run's alerts appear all at once or not at all, and a
    run that is already stored is left as it is, so a failed or repeated run can be started again. Runs must not overlap
    in time. Later changes of status belong in the action log, not in this table.
    """
    spark = scored.sparkSession
    if not folder_exists(spark, f"{path}/run={run}"):
        highest = read_alert_table(spark, path).agg(F.max("alert_number")).first()[0] or 0
        alerts = generate_alerts(scored, threshold, created_at, first_number=highest + 1).withColumn("run", F.lit(run))
        # the partition is written aside and moved into place when complete
        alerts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(path)
    return read_alert_table(spark, path)


def alert_aging(alerts: DataFrame, actions: DataFrame) -> DataFrame:
    """Per risk level, how long alerts wait for their first valid action and for their resolution, in hours.

    An alert is resolved if its last valid action says confirmed_fraud or false_positive.
    Actions from before the alert give negative times. Means and medians are NULL without such alerts.
    """
    order = F.struct("acted_at", "action_id")
    done = F.col("last_status").isin("confirmed_fraud", "false_positive")
    acted = normalise_actions(actions).where("is_valid").groupBy("transaction_id").agg(
        F.min_by("acted_at", order).alias("first_at"), F.max_by("acted_at", order).alias("last_at"),
        F.max_by("status_clean", order).alias("last_status"))
    waits = F.array(F.struct(F.lit("action").alias("until"), hours_between("created_at", "first_at").alias("hours")),
                    F.struct(F.lit("resolution").alias("until"), F.when(done, hours_between("created_at", "last_at")).alias("hours")))
    rows = checkpointed(alerts.join(acted, "transaction_id", "left").select("risk_level", F.inline(waits)))
    keys = ["risk_level", "until"]
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("alerts"), F.count("hours").alias("n"), F.avg("hours").alias("mean"))
    stats = stats.join(group_medians(rows, "hours", keys), keys, "left")

    def of(until: str, column: str):
        return F.max(F.when(F.col("until") == until, F.col(column)))

    return stats.groupBy("risk_level").agg(
        F.max("alerts").alias("alerts"), of("action", "n").alias("acted"), of("action", "mean").alias("mean_hours_to_action"),
        of("action", "median").alias("median_hours_to_action"), of("resolution", "n").alias("resolved"),
        of("resolution", "mean").alias("mean_hours_to_resolution"), of("resolution", "median").alias("median_hours_to_resolution"))


def normalise_actions(actions: DataFrame) -> DataFrame:
    """Drop retried copies, trim and lower-case the status, and mark it valid or not."""
    deduped = actions.dropDuplicates(["action_id"])
    status = F.lower(F.trim(F.col("status")))
    return (deduped.withColumn("status_clean", status)
            .withColumn("is_valid", F.coalesce(status.isin(*STATUSES), F.lit(False))))


def apply_actions(alerts: DataFrame, actions: DataFrame) -> dict[str, DataFrame]:
    """Current alert state after the action log, plus the quarantined and unmatched actions.

    Returns ``{"alerts", "quarantine", "unmatched"}``. The status is that of the last
    valid action by (acted_at, action_id), else 'open'; the note is that of the last
    valid action with a non-NULL, non-empty note, else ''. Any status may follow any
    other, and an action applied twice changes nothing.
    """
    norm = normalise_actions(actions)
    valid = norm.where(F.col("is_valid"))
    quarantine = norm.where(~F.col("is_valid"))
    keys = alerts.select(F.col("transaction_id").alias("__tid"))
    unmatched = valid.join(keys, valid["transaction_id"] == keys["__tid"], "left_anti")
    order = F.struct("acted_at", "action_id")
    has_note = F.col("notes").isNotNull() & (F.col("notes") != "")
    latest = valid.groupBy("transaction_id").agg(
        F.max_by("status_clean", order).alias("__status"),
        F.max_by(F.when(has_note, F.col("notes")), F.when(has_note, order)).alias("__notes"))
    state = (alerts.join(latest, "transaction_id", "left")
             .withColumn("status", F.coalesce(F.col("__status"), F.col("status")))
             .withColumn("analyst_notes", F.coalesce(F.col("__notes"), F.col("analyst_notes")))
             .drop("__status", "__notes"))
    return {"alerts": state, "quarantine": quarantine, "unmatched": unmatched}


def open_alerts(alerts: DataFrame) -> DataFrame:
    return alerts.where(F.col("status").isin(*OPEN_STATUSES))


def alerts_by_risk(alerts: DataFrame, level: str) -> DataFrame:
    return alerts.where(F.col("risk_level") == F.lit(level))


def false_positive_rate(alerts: DataFrame) -> DataFrame:
    """false_positive / (false_positive + confirmed_fraud); dismissed ignored; 0 if none resolved."""
    agg = alerts.agg(F.count_if(F.col("status") == "false_positive").alias("false_positive"),
                     F.count_if(F.col("status") == "confirmed_fraud").alias("confirmed_fraud"))
    rate = F.coalesce(F.try_divide(F.col("false_positive").cast("double"),
                                   F.col("false_positive") + F.col("confirmed_fraud")), F.lit(0.0))
    return agg.withColumn("false_positive_rate", rate)


def alert_breakdown(alerts: DataFrame) -> DataFrame:
    """Counts by status and by risk level, only for values that occur."""
    by_status = alerts.groupBy(F.col("status").alias("value")).count().select(
        F.lit("status").alias("dimension"), "value", F.col("count").alias("alerts"))
    by_level = alerts.groupBy(F.col("risk_level").alias("value")).count().select(
        F.lit("risk_level").alias("dimension"), "value", F.col("count").alias("alerts"))
    return by_status.unionByName(by_level)


def alert_score_summary(alerts: DataFrame) -> DataFrame:
    """Count, mean, exact median, max and min of hybrid scores; NULL scores without alerts."""
    spark = alerts.sparkSession
    row = alerts.agg(F.count(F.lit(1)).alias("alerts"), F.avg("hybrid_score").alias("mean_score"),
                     F.max("hybrid_score").alias("max_score"), F.min("hybrid_score").alias("min_score")).first()
    median = exact_quantile(alerts, "hybrid_score", 0.5) if row["alerts"] else None
    return spark.createDataFrame(
        [(int(row["alerts"]), row["mean_score"], median, row["max_score"], row["min_score"])],
        "alerts bigint, mean_score double, median_score double, max_score double, min_score double")


def top_alerts(alerts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest scores, ties in creation (alert number) order, ranked from 1."""
    order = [F.desc("hybrid_score"), F.asc("alert_number")]
    best = alerts.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))

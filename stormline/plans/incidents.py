"""Incident analytics: counts per type and the busiest times of day.

The incident log is text-heavy and dirty: copies of the same incident, times in
``M/D/YY H:MM`` that may be missing or impossible, and categories in varying
case and padding.  Every aggregate here is a built-in grouped count; the only
windows run over at most one row per (group, time-of-day slot).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormline.functions.expressions import normalise_category, parse_incident_time
from stormline.session import job_dir
from stormline.sources.runs import publish
from stormline.sources.tables import read_table, scan_csv_text


def distinct_incidents(incidents: DataFrame) -> DataFrame:
    """One row per incident_id; copies share every column, so any one stands."""
    return incidents.dropDuplicates(["incident_id"])


def with_parsed_time(incidents: DataFrame) -> DataFrame:
    """Add ``occurred_ts`` (null when missing or impossible) and ``valid``."""
    ts = parse_incident_time("occurred")
    return incidents.withColumn("occurred_ts", ts).withColumn("valid", F.col("occurred_ts").isNotNull())


def incident_time_parse(incidents: DataFrame) -> DataFrame:
    parsed = with_parsed_time(distinct_incidents(incidents.select("incident_id", "occurred")))
    return parsed.select("incident_id", "occurred", "occurred_ts", "valid")


def counts_by_category(incidents: DataFrame) -> DataFrame:
    """Distinct incidents per normalised category; null and empty form one null group."""
    d = distinct_incidents(incidents.select("incident_id", "category"))
    return (d.groupBy(normalise_category("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n")))


def _check_slot_hours(slot_hours: int) -> None:
    if slot_hours <= 0 or 24 % slot_hours != 0:
        raise ValueError(f"slot_hours must divide 24, got {slot_hours}")


def _slot(slot_hours: int):
    return (F.floor(F.hour("occurred_ts") / slot_hours) * slot_hours).cast("int")


def valid_time_incidents(incidents: DataFrame, extra: list[str]) -> DataFrame:
    d = distinct_incidents(incidents.select("incident_id", "occurred", *extra))
    return with_parsed_time(d).filter(F.col("valid"))


def busiest_time_slots(incidents: DataFrame, slot_hours: int = 1, k: int | None = 3) -> DataFrame:
    """Time-of-day slots ranked by incident count over all days.

    ``rank`` is 1 plus the number of slots with a larger count, so ties share a
    rank and all ties at the cut stay.  With ``k=None`` every slot is listed,
    including slots without incidents.
    """
    _check_slot_hours(slot_hours)
    spark = incidents.sparkSession
    counts = (valid_time_incidents(incidents, []).groupBy(_slot(slot_hours).alias("slot_start"))
              .agg(F.count(F.lit(1)).alias("n")))
    # The slots of a day: at most 24 rows, so broadcasting them is always cheap.
    spine = spark.range(0, 24, slot_hours).select(F.col("id").cast("int").alias("slot_start"))
    full = F.broadcast(spine).join(counts, "slot_start", "left").fillna(0, ["n"])
    # At most 24 slots, so ranking them in one window partition is cheap.
    ranked = full.select("slot_start", (F.col("slot_start") + slot_hours).alias("slot_end"), "n",
                         F.rank().over(Window.orderBy(F.col("n").desc())).cast("int").alias("rank"))
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def busiest_slots_by(incidents: DataFrame, group: str, group_expr: Column, source: str,
                     slot_hours: int = 1, k: int | None = 3) -> DataFrame:
    """Per group, its time-of-day slots with incidents ranked by count.

    ``group_expr`` derives the group from the ``source`` column; incidents whose
    group is null are skipped.  Counts are partially aggregated per (group,
    slot) before the shuffle, so a group holding most incidents stays cheap.
    """
    _check_slot_hours(slot_hours)
    rows = valid_time_incidents(incidents, [source])
    rows = rows.withColumn(group, group_expr).filter(F.col(group).isNotNull())
    counts = rows.groupBy(group, _slot(slot_hours).alias("slot_start")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(group).orderBy(F.col("n").desc())
    ranked = counts.select(group, "slot_start", (F.col("slot_start") + slot_hours).alias("slot_end"),
                           "n", F.rank().over(w).cast("int").alias("rank"))
    return ranked if k is None else ranked.filter(F.col("rank") <= k)


def busiest_slots_by_category(incidents: DataFrame, slot_hours: int = 1, k: int | None = 3) -> DataFrame:
    return busiest_slots_by(incidents, "category", normalise_category("category"), "category",
                            slot_hours, k)


def busiest_slots_by_district(incidents: DataFrame, slot_hours: int = 1, k: int | None = 3) -> DataFrame:
    return busiest_slots_by(incidents, "district", F.col("district"), "district", slot_hours, k)


def incident_summary(counts: DataFrame, slots: DataFrame) -> DataFrame:
    """Share of all incidents per category and its busiest one-hour slot."""
    top = (slots.filter(F.col("rank") == 1).groupBy("category")
           .agg(F.min("slot_start").alias("busiest_slot_start")))
    top = top.join(slots.select("category", F.col("slot_start").alias("busiest_slot_start"),
                                F.col("n").alias("busiest_slot_n")),
                   ["category", "busiest_slot_start"])
    # One row per category: the grand total is a window over a small table.
    total = F.sum("n").over(Window.partitionBy())
    share = F.round(F.lit(100.0) * F.col("n") / total, 3)
    return (counts.join(top, "category", "left")
            .select("category", "n", share.alias("share_pct"), "busiest_slot_start",
                    "busiest_slot_n"))


def daily_counts(incidents: DataFrame) -> DataFrame:
    """Distinct valid-time incidents per calendar day and normalised category.

    Null and empty categories form one null group, as in the category totals.
    """
    rows = valid_time_incidents(incidents, ["category"])
    return (rows.groupBy(F.to_date("occurred_ts").alias("day"),
                         normalise_category("category").alias("category"))
            .agg(F.count(F.lit(1)).alias("n")))


INCIDENT_COLUMNS = ["incident_id", "occurred", "category", "district"]


def load_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "incidents", INCIDENT_COLUMNS)


def incident_time_parse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed times, with invalid ones written to a quarantine table."""
    parsed = incident_time_parse(load_incidents(spark, tables_dir))
    publish(parsed.filter(~F.col("valid")), job_dir(spark, tables_dir, "incident_time_quarantine"))
    return parsed


def incident_counts_by_category_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts_by_category(load_incidents(spark, tables_dir))


def busiest_time_slots_job(spark: SparkSession, tables_dir: str, slot_hours: int = 1,
                           k: int | None = 3) -> DataFrame:
    return busiest_time_slots(load_incidents(spark, tables_dir), slot_hours, k)


def busiest_slots_by_category_job(spark: SparkSession, tables_dir: str, slot_hours: int = 1,
                                  k: int | None = 3) -> DataFrame:
    return busiest_slots_by_category(load_incidents(spark, tables_dir), slot_hours, k)


def busiest_slots_by_district_job(spark: SparkSession, tables_dir: str, slot_hours: int = 1,
                                  k: int | None = 3) -> DataFrame:
    return busiest_slots_by_district(load_incidents(spark, tables_dir), slot_hours, k)


def incident_daily_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_counts(load_incidents(spark, tables_dir))


def incident_report(spark: SparkSession, incidents: DataFrame, source: str) -> DataFrame:
    """The whole incident job: quarantine bad times, write counts and busiest slots.

    Returns one row per category with its share of all incidents and its
    busiest one-hour slot, read back from the tables written for ``source``.
    """
    parsed = incident_time_parse(incidents)
    publish(parsed.filter(~F.col("valid")), job_dir(spark, source, "incident_time_quarantine"))
    counts = publish(counts_by_category(incidents), job_dir(spark, source, "incident_counts_by_category"))
    slots = publish(busiest_slots_by_category(incidents, 1, 3), job_dir(spark, source, "busiest_slots_by_category"))
    return incident_summary(counts, slots)


def incident_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incident_report(spark, load_incidents(spark, tables_dir), tables_dir)


def incident_report_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """The incident report over a log kept as CSV files with a header line."""
    columns = {"incident_id": "long", "occurred": "string", "category": "string", "district": "int"}
    return incident_report(spark, scan_csv_text(spark, path, columns), path)

"""Structured Streaming versions of the incident, request and observation jobs.

Every stream follows one pattern:

1. read the source as a stream, and drop resent copies with Spark's stateful
   deduplication;
2. in ``foreachBatch``, write what the micro-batch contributes under a folder
   named after its batch id, overwriting that folder.  A batch replayed after a
   failure rewrites the same folder, so nothing is lost or counted twice;
3. the current result is the aggregate of all contributions, read back as a
   batch query when the stream has caught up.

Progress (offsets and deduplication state) lives in a checkpoint under the
session's shared folder, so a restarted job resumes where it stopped.  Runs use
``availableNow``: process everything that has arrived, then stop.

The observation table differs in steps 2 and 3: each batch is merged into the stored
table, of which only the days with new readings are written again.

Deduplication remembers every id seen, because a copy may arrive at any distance from
the first.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stormline.functions.expressions import normalise_category, parse_incident_time
from stormline.plans import readings as rd
from stormline.plans import requests as rq
from stormline.session import job_dir
from stormline.sources.tables import read_table

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table as a stream.

    ``tables_dir`` is watched for files named ``<name>.parquet``; a folder of that
    name (a table written in parts) is read whole.
    """
    schema = read_table(spark, tables_dir, name).select(*columns).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    try:
        spark.read.parquet(posixpath.join(path, "*"))
    except AnalysisException:
        # A single file: watch its folder for files of that name.
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir).select(*columns)
    return reader.parquet(path).select(*columns)


def stream_folder(spark: SparkSession, folder: str, like: DataFrame,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of Parquet files with ``like``'s schema as a stream."""
    reader = spark.readStream.schema(like.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def _read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch contributions under ``path``; empty when the stream has seen nothing."""
    try:
        return spark.read.schema(f"{schema}, {BATCH_COLUMN} long").parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} long")


def _run(query_writer, checkpoint: str) -> None:
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Incident counts per category ------------------------------------------------

def incident_counts_stream_run(incidents: DataFrame, out_dir: str) -> None:
    """Count distinct incidents per normalised category as they arrive."""
    distinct = incidents.dropDuplicates(["incident_id"])
    counts_path = f"{out_dir}/counts"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy(normalise_category("category").alias("category")).agg(
            F.count(F.lit(1)).alias("n"))
        _write_batch(part, counts_path, batch_id)

    _run(distinct.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint")


def incident_counts_current(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_parts(spark, f"{out_dir}/counts", "category string, n long")
    return parts.groupBy("category").agg(F.sum("n").alias("n"))


def incident_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, tables_dir, "streams/incident_counts")
    source = stream_table(spark, tables_dir, "incidents", ["incident_id", "category"])
    incident_counts_stream_run(source, out)
    return incident_counts_current(spark, out)


# Incident counts per hour of day ---------------------------------------------

def slot_counts_stream_run(incidents: DataFrame, out_dir: str) -> None:
    """Count distinct valid-time incidents per hour of day; quarantine invalid times."""
    distinct = incidents.dropDuplicates(["incident_id"])
    counts_path = f"{out_dir}/counts"
    quarantine_path = f"{out_dir}/quarantine"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = batch.withColumn("occurred_ts", parse_incident_time("occurred"))
        _write_batch(parsed.filter(F.col("occurred_ts").isNull())
                     .select("incident_id", "occurred"), quarantine_path, batch_id)
        part = (parsed.filter(F.col("occurred_ts").isNotNull())
                .groupBy(F.hour("occurred_ts").cast("int").alias("slot_start"))
                .agg(F.count(F.lit(1)).alias("n")))
        _write_batch(part, counts_path, batch_id)

    _run(distinct.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint")


def slot_counts_current(spark: SparkSession, out_dir: str) -> DataFrame:
    parts = _read_parts(spark, f"{out_dir}/counts", "slot_start int, n long")
    counts = parts.groupBy("slot_start").agg(F.sum("n").alias("n"))
    # The 24 hours of a day: a fixed, tiny table.
    spine = spark.range(24).select(F.col("id").cast("int").alias("slot_start"))
    full = F.broadcast(spine).join(counts, "slot_start", "left").fillna(0, ["n"])
    rank = F.rank().over(Window.orderBy(F.col("n").desc())).cast("int")
    return full.select("slot_start", (F.col("slot_start") + 1).alias("slot_end"),
                       F.col("n").cast("bigint").alias("n"), rank.alias("rank"))


def slot_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, tables_dir, "streams/slot_counts")
    source = stream_table(spark, tables_dir, "incidents", ["incident_id", "occurred"])
    slot_counts_stream_run(source, out)
    return slot_counts_current(spark, out)


# Request validation ------------------------------------------------------------

VALIDATED_SCHEMA = ("request_id long, station_id long, api_version string, horizon string, "
                    "requested_at timestamp_ntz, accepted boolean, reason string, hours int, "
                    "family string")


def request_validation_stream_run(requests: DataFrame, stations: DataFrame, out_dir: str) -> None:
    """Validate requests as they arrive; rejected ones also go to a rejection table.

    Retries are found by their id, however late they come.  No watermark discards
    requests, so the state holds every id seen.
    """
    distinct = requests.dropDuplicates(["request_id"])
    validated = rq.validate_requests(distinct, stations, deduplicate=False)
    valid_path = f"{out_dir}/validated"
    rejected_path = f"{out_dir}/rejected"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch, valid_path, batch_id)
        _write_batch(batch.filter(~F.col("accepted")), rejected_path, batch_id)
        batch.unpersist()

    _run(validated.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint")


def request_validation_current(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read_parts(spark, f"{out_dir}/validated", VALIDATED_SCHEMA).drop(BATCH_COLUMN)


def request_validation_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, tables_dir, "streams/request_validation")
    source = stream_table(spark, tables_dir, "forecast_requests", rq.REQUEST_COLUMNS)
    stations = read_table(spark, tables_dir, "weather_stations", ["station_id"])
    request_validation_stream_run(source, stations, out)
    return request_validation_current(spark, out)


# Hourly observations -----------------------------------------------------------

SUMS = ["sum_temp", "n_temp", "sum_hum", "n_hum"]
SUMS_SCHEMA = ("station_id long, ts timestamp_ntz, sum_temp double, n_temp long, sum_hum double, n_hum long, "
               "merged_batch long, day date, slot int")


def _stored_sums(spark: SparkSession, out_dir: str) -> DataFrame:
    try:
        return spark.read.schema(SUMS_SCHEMA).parquet(f"{out_dir}/sums")
    except AnalysisException:  # nothing merged yet
        return spark.createDataFrame([], SUMS_SCHEMA)


def _newest(stored: DataFrame) -> DataFrame:
    """The slot of each day that holds its newest sums."""
    return stored.groupBy("day").agg(F.max_by("slot", "merged_batch").alias("slot"))


def merge_sums(part: DataFrame, out_dir: str, batch_id: int) -> None:
    """Add a batch's sums and counts per station and hour to the stored ones.

    Each day has two slots.  The new sums go to the one that does not hold the newest
    older ones, so a batch that stops half-way and runs again starts from the same rows.
    """
    part = part.withColumn("day", F.to_date("ts")).persist()
    stored = _stored_sums(part.sparkSession, out_dir).where(F.col("merged_batch") < batch_id)
    touched = stored.join(part.select("day").distinct(), "day", "left_semi")
    newest = _newest(touched)
    columns = ["station_id", "ts", "day"]
    merged = (touched.join(newest, ["day", "slot"]).select(*columns, *SUMS).unionByName(part.select(*columns, *SUMS))
              .groupBy(*columns).agg(*[F.sum(c).alias(c) for c in SUMS]))
    placed = merged.join(newest, "day", "left").select(
        "station_id", "ts", *SUMS, F.lit(batch_id).cast("long").alias("merged_batch"), "day",
        (1 - F.coalesce("slot", F.lit(1))).alias("slot"))
    (placed.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "slot").parquet(f"{out_dir}/sums"))
    part.unpersist()


def observations_stream_run(temperature: DataFrame, humidity: DataFrame, stations: DataFrame,
                            out_dir: str) -> None:
    """Merge arriving readings into the stored sums and counts per station and hour.

    Invalid readings go to a quarantine as they arrive.  Late readings, by any
    delay, add to their own hour; resent copies are found by their id, so the state
    holds every id seen.
    """
    def distinct(stream: DataFrame, measure: str) -> DataFrame:
        return (stream.select(F.lit(measure).alias("measure"), *rd.READING_COLUMNS)
                .dropDuplicates(["reading_id"]))

    both = distinct(temperature, "temp").unionByName(distinct(humidity, "hum"))
    checked = rd.with_reason(both, stations)
    quarantine_path = f"{out_dir}/quarantine"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(rd.quarantined_readings(batch), quarantine_path, batch_id)
        valid = rd.valid_hourly_readings(batch)
        is_t = F.col("measure") == "temp"
        is_h = F.col("measure") == "hum"
        part = valid.groupBy("station_id", "ts").agg(
            F.sum(F.when(is_t, F.col("value"))).alias("sum_temp"),
            F.count(F.when(is_t, F.lit(1))).alias("n_temp"),
            F.sum(F.when(is_h, F.col("value"))).alias("sum_hum"),
            F.count(F.when(is_h, F.lit(1))).alias("n_hum"))
        merge_sums(part, out_dir, batch_id)
        batch.unpersist()

    _run(checked.writeStream.foreachBatch(per_batch), f"{out_dir}/checkpoint")


def observations_current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The hourly observation table as of the last complete run."""
    stored = _stored_sums(spark, out_dir)
    return (stored.join(_newest(stored), ["day", "slot"]).filter((F.col("n_temp") > 0) & (F.col("n_hum") > 0))
            .select("station_id", "ts", (F.col("sum_temp") / F.col("n_temp")).alias("temp"),
                    (F.col("sum_hum") / F.col("n_hum")).alias("hum"), "n_temp", "n_hum"))


def observations_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = job_dir(spark, tables_dir, "streams/observations")
    temp = stream_table(spark, tables_dir, "temperature_readings", rd.READING_COLUMNS)
    hum = stream_table(spark, tables_dir, "humidity_readings", rd.READING_COLUMNS)
    stations = read_table(spark, tables_dir, "weather_stations", ["station_id"])
    observations_stream_run(temp, hum, stations, out)
    return observations_current(spark, out)

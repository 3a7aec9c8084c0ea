"""Volume data quality checks: invalid rows, precision loss, name variants, gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelwise.functions.text import fold_name
from barrelwise.functions.times import parse_time
from barrelwise.operators.joins import lookup_join
from barrelwise.operators.medians import median_and_deviation
from barrelwise.plans.volumes.records import (
    PLACE_COLUMNS,
    TOTAL_VOLUME_TYPE,
    VolumeMode,
    parse_valid_records,
    parse_records,
    filter_known_places,
)
from barrelwise.sources.stored import AppendTable
from barrelwise.sources.volume_csv import FIELDS, HEADER_LINE, parse_deliveries
from barrelwise.workspace import cached, materialize


def accepted_table(folder: str) -> AppendTable:
    return AppendTable(
        f"{folder}/accepted",
        "file_id bigint, line_no int, ts timestamp, volume decimal(18,5),"
        " province string, city string",
    )


def quarantine_table(folder: str) -> AppendTable:
    return AppendTable(
        f"{folder}/quarantine",
        "file_id bigint, line_no int, reason string, raw_line string",
    )


def validate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Parse all records and set `reason` to the first failed check, or null if valid."""
    reason = (
        F.when(F.col("raw_line") == HEADER_LINE, "header")
        .when(F.col("field_count") != len(FIELDS), "field_count")
        .when(F.isnull("ts"), "bad_time")
        .when(F.isnull("volume"), "bad_volume")
        .when(F.isnull("province") | F.isnull("city"), "no_place")
    )
    return parse_records(parse_deliveries(deliveries)).withColumn("reason", reason)


def run_quarantine(deliveries: DataFrame, output_folder: str, load: str) -> None:
    """Route records to `accepted_table` or `quarantine_table` under the given load ID."""
    validated = validate_deliveries(deliveries.select("file_id", "content")).withColumn(
        "raw_line", F.when(F.isnotnull("reason"), F.col("raw_line"))
    )
    with cached(validated):
        accepted_table(output_folder).write(validated.where("reason IS NULL"), load)
        quarantine_table(output_folder).write(
            validated.where("reason IS NOT NULL"), load
        )


def audit_volume_casts(deliveries: DataFrame) -> DataFrame:
    """Return each file's non-null volume count and total volume under each `VolumeMode`."""
    cast_columns = (
        mode.parse(F.col("volume")).alias(mode.value) for mode in VolumeMode
    )
    volumes = parse_deliveries(deliveries).select("file_id", "line_no", *cast_columns)
    with_empty_files = volumes.unionByName(
        deliveries.select("file_id"), allowMissingColumns=True
    )
    return with_empty_files.groupBy("file_id").agg(
        F.count("line_no").alias("records"),
        *(F.count(mode.value).alias(f"{mode.value}_count") for mode in VolumeMode),
        *(F.sum(mode.value).alias(f"{mode.value}_total") for mode in VolumeMode),
    )


def find_restatements(deliveries: DataFrame) -> DataFrame:
    """Compare the first and last delivery of each redelivered file.

    Records are compared after parsing, ignoring order, so a duplicate delivery shows no changes.
    """
    arrival_order = F.struct("arrived_at", "file_id")
    versions = deliveries.groupBy("file_name").agg(
        F.count("*").alias("deliveries"),
        F.min(arrival_order)["file_id"].alias("first_file_id"),
        F.max(arrival_order)["file_id"].alias("last_file_id"),
    )
    redelivered = versions.where("deliveries > 1")
    signs = redelivered.selectExpr(
        "stack(2, first_file_id, -1, last_file_id, 1) AS (file_id, sign)"
    )
    differences = (
        parse_records(parse_deliveries(deliveries.join(signs, "file_id")))
        .groupBy("file_name", *FIELDS)
        .agg(F.sum("sign").alias("net"))
        .groupBy("file_name")
        .agg(
            F.expr("sum(greatest(net, 0))").alias("added"),
            F.expr("sum(greatest(-net, 0))").alias("removed"),
            F.expr("sum(net * volume)").cast(TOTAL_VOLUME_TYPE).alias("volume_change"),
        )
    )
    return redelivered.join(differences, "file_name", "left").fillna(0)


def find_city_name_variants(records: DataFrame) -> DataFrame:
    """Map city names that differ only in case or padding to their most frequent spelling."""
    spellings = (
        records.groupBy("city")
        .agg(F.count("*").alias("reports"))
        .withColumn("folded", fold_name(F.col("city")))
    )
    name_window = Window.partitionBy("folded")
    canonical_name = F.min(F.struct(-F.col("reports"), "city")).over(name_window)[
        "city"
    ]
    variants = spellings.withColumns(
        {
            "usual_city": canonical_name,
            "group_reports": F.sum("reports").over(name_window),
            "spellings": F.count_if(F.col("folded") != "").over(name_window),
        }
    )
    return variants.where("spellings > 1").select(
        "city", "reports", "usual_city", "group_reports"
    )


def find_reporting_gaps(records: DataFrame, min_days: int = 7) -> DataFrame:
    """Find gaps of at least `min_days` missing dates between a place's consecutive reports."""
    day = F.to_date(parse_time(F.col("ts")))
    # collect_set is bounded by the number of distinct dates, regardless of the record count.
    report_dates = (
        filter_known_places(records)
        .groupBy(*PLACE_COLUMNS)
        .agg(F.collect_set(day).alias("days"))
    )
    sorted_days = F.sort_array("days")
    gaps = F.zip_with(
        sorted_days,
        F.slice(sorted_days, 2, F.size("days")),
        lambda prev_day, next_day: F.struct(
            F.date_add(prev_day, 1).alias("gap_start"),
            F.date_sub(next_day, 1).alias("gap_end"),
            (F.datediff(next_day, prev_day) - 1).alias("silent_days"),
        ),
    )
    return report_dates.select(*PLACE_COLUMNS, F.inline(gaps)).where(
        F.col("silent_days") >= min_days
    )


def detect_outliers(records: DataFrame, threshold: int = 10) -> DataFrame:
    """Return volumes more than `threshold` median absolute deviations from their place's median."""
    volumes = materialize(
        parse_valid_records(filter_known_places(records)).select(
            *PLACE_COLUMNS, "ts", "volume"
        )
    )
    place_stats = materialize(median_and_deviation(volumes, PLACE_COLUMNS, "volume"))
    return (
        lookup_join(volumes, place_stats, PLACE_COLUMNS)
        .where(
            F.abs(F.col("volume") - F.col("median")) > threshold * F.col("deviation")
        )
        .withColumnsRenamed(
            {"median": "median_volume", "deviation": "median_deviation"}
        )
    )

"""A small stored summary of the trips' CO2 that follows re-delivered monthly files.

``emission_summary`` has one row per colour, pickup date and hour, which is enough
for the emissions report.  It is partitioned by month of pickup.  Beside it,
``emission_summary_inputs`` names the folder of each monthly file, and the factor of
each colour, that the summary was made from.  A refresh compares them with the trip
table, so it finds every file replaced since, and is finished only when it has
noted its own inputs: one that was stopped is done again by the next.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabcarbon.functions.time import day_of_week, hour_of_day, iso_week, month_of_year
from cabcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules, clean_trips
from cabcarbon.operators.enrich import enrich_trips, factor_per_colour
from cabcarbon.operators.report import report_from_stats
from cabcarbon.operators.stats import BUCKET_KINDS, WHOLE
from cabcarbon.plans.load import partition_folders, read_trip_table
from cabcarbon.plans.storage import database_folder, new_version, store_table
from cabcarbon.schema import CONFORMED_FIELDS, TRIP_COLUMNS, struct_type

SUMMARY = "emission_summary"
INPUTS = "emission_summary_inputs"
SUMMARY_FIELDS = (("taxi_type", "string"), ("pickup_date", "date"), ("hour_of_day", "bigint"), ("trips", "bigint"), ("total_kg", "double"),
                  ("exact_kg", "decimal(38,12)"), ("max_kg", "double"), ("max_pickup", "timestamp_ntz"), ("pickup_month", "string"))


def pickup_month() -> F.Column:
    """The month of pickup as text such as 2024-03."""
    return F.substring(F.col("pickup_datetime").cast("string"), 1, 7)


def summarise_emissions(enriched: DataFrame) -> DataFrame:
    """The summary's rows for some enriched trips.

    Trips are first summed by their exact CO2, of which there are few values, so
    the earliest of the largest trips is found by hash and without a second pass.
    """
    co2 = F.col("trip_co2_kgs")
    same = (enriched.filter(co2.isNotNull())
            .groupBy("taxi_type", F.to_date("pickup_datetime").alias("pickup_date"), hour_of_day("pickup_datetime").alias("hour_of_day"), co2)
            .agg(F.count("*").alias("trips"), F.sum(co2).alias("kg"), F.try_sum(co2.try_cast("decimal(38,12)")).alias("exact"),
                 F.min("pickup_datetime").alias("first")))
    return (same.groupBy("taxi_type", "pickup_date", "hour_of_day")
            .agg(F.sum("trips").alias("trips"), F.sum("kg").alias("total_kg"), F.try_sum("exact").try_cast("decimal(38,12)").alias("exact_kg"),
                 F.max(co2).alias("max_kg"), F.max_by("first", co2).alias("max_pickup"))
            .withColumn("pickup_month", F.substring(F.col("pickup_date").cast("string"), 1, 7)))


def read_summary(spark: SparkSession, database: str) -> DataFrame:
    """The stored summary, one row per colour, pickup date and hour."""
    return spark.table(f"{database}.{SUMMARY}").drop("pickup_month", "exact_kg")


def _changed_months(spark: SparkSession, before: dict, now: dict) -> list[str]:
    """Months of pickup in which the replaced files gained or lost a trip."""
    sides = []
    for files, other, side in ((before, now, False), (now, before, True)):
        for (colour, name), folder in files.items():
            if other.get((colour, name)) != folder:
                rows = spark.read.schema(struct_type(CONFORMED_FIELDS)).parquet(folder)
                sides.append(rows.withColumns({"taxi_type": F.lit(colour), "side": F.lit(side)}).select(*TRIP_COLUMNS, "side"))
    if not sides:
        return []
    trips = reduce(DataFrame.unionAll, sides).groupBy(*TRIP_COLUMNS).agg(F.min("side").alias("a"), F.max("side").alias("b"))
    months = trips.filter("a = b AND pickup_datetime IS NOT NULL").select(pickup_month().alias("month")).distinct()
    return sorted(r.month for r in months.collect())


def refresh_summary(spark: SparkSession, database: str, factors: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> list[str] | None:
    """Bring the stored summary up to date with the trip table of ``database``.

    Returns the months of pickup that were summed anew, or None if all were: at
    first, and when an emission factor changed.  A trip's copies share their
    pickup, so a month's trips are all found by it, whichever files carry them.
    Other months' files stay as they are.  Use the same ``rules`` each time, and
    keep the earlier rows of replaced files in storage until the next refresh.
    """
    table, inputs = f"{database}.{SUMMARY}", f"{database}.{INPUTS}"
    now = partition_folders(spark, database)
    grams = {(colour, "co2_grams_per_mile"): str(g) for colour, g in factor_per_colour(factors).items()}
    known = {(r.taxi_type, r.name): r.value for r in spark.table(inputs).collect()} if spark.catalog.tableExists(inputs) else {}
    before = {name: value for name, value in known.items() if name[1] != "co2_grams_per_mile"}
    if known and {name: known[name] for name in known.keys() - before.keys()} == grams:
        months = _changed_months(spark, before, now)
    else:
        months = None
    trips = read_trip_table(spark, database)
    if months is not None:
        trips = trips.filter(pickup_month().isin(months))
        if months:
            # The scan skips files and row groups outside the months' range.
            start, end = (F.to_date(F.lit(f"{m}-01")) for m in (months[0], months[-1]))
            pickup = F.col("pickup_datetime")
            trips = trips.filter((pickup >= start.cast("timestamp_ntz")) & (pickup < F.add_months(end, 1).cast("timestamp_ntz")))
    if months != []:
        folder = new_version(spark, table)
        fresh = summarise_emissions(enrich_trips(clean_trips(trips, rules), factors))
        fresh.repartition("pickup_month").write.partitionBy("pickup_month").parquet(folder)
        columns = ", ".join(f"{name} {kind}" for name, kind in SUMMARY_FIELDS)
        written = {r.pickup_month for r in spark.read.schema(columns).parquet(folder).select("pickup_month").distinct().collect()}
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet PARTITIONED BY (pickup_month) "
                  f"LOCATION '{database_folder(spark, database)}/{SUMMARY}'")
        stored = {r.partition.partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
        for month in sorted(written):
            spec = f"PARTITION (pickup_month='{month}')"
            change = f"{spec} SET LOCATION" if month in stored else f"ADD {spec} LOCATION"
            spark.sql(f"ALTER TABLE {table} {change} '{folder}/pickup_month={month}'")
        for month in (stored if months is None else stored & set(months)) - written:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION (pickup_month='{month}')")
    if known != now | grams:
        rows = [(*name, value) for name, value in sorted((now | grams).items())]
        store_table(spark.createDataFrame(rows, "taxi_type string, name string, value string").coalesce(1), inputs)
    return months


def report_from_summary(spark: SparkSession, database: str) -> DataFrame:
    """The emissions report from the stored summary alone."""
    day = F.col("pickup_date")
    buckets = {"hour": F.col("hour_of_day"), "weekday": day_of_week(day), "week": iso_week(day), "month": month_of_year(day)}
    entries = [F.struct(F.lit(kind).alias("bucket_kind"), buckets[kind].alias("bucket")) for kind in BUCKET_KINDS]
    entries.append(F.struct(F.lit(WHOLE).alias("bucket_kind"), F.lit(None).cast("bigint").alias("bucket")))
    none = F.lit(None)
    largest = F.struct((-F.col("max_kg")).alias("order"), F.col("max_pickup").alias("pickup_datetime"), F.col("max_kg").alias("trip_co2_kgs"),
                       none.cast("timestamp_ntz").alias("dropoff_datetime"), none.cast("double").alias("trip_distance"),
                       none.cast("bigint").alias("duration_minutes"))
    exact = F.when(F.abs(F.sum("total_kg")) < 1e15, F.try_sum("exact_kg").try_cast("decimal(38,20)"))
    stats = (spark.table(f"{database}.{SUMMARY}").select("*", F.inline(F.array(*entries))).groupBy("taxi_type", "bucket_kind", "bucket")
             .agg(F.coalesce((exact / F.sum("trips")).cast("double"), F.sum("total_kg") / F.sum("trips")).alias("avg_co2_kgs"),
                  F.min(largest).alias("largest")))
    return report_from_stats(stats)

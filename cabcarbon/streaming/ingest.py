"""Ingesting monthly trip files from a watched folder as a stream.

The stream carries the names of arriving files, a bounded number for each
micro-batch.  Every micro-batch, in ``foreachBatch``:

1. reads its files as the monthly load does, so changed column types are
   conformed, and files that cannot be read are skipped and listed in
   ``files``; then applies the row cleaning rules;
2. reads the cleaned trips of earlier batches for the pickup days of each colour that
   the batch touches (the table is partitioned by batch and pickup month, so other
   months are pruned);
3. collapses repeated trips and drops those already stored with one grouping of
   both (combined on the map side, so a trip repeated across a third of the
   batch sends one row per task);
4. writes the new trips into its own ``batch_id`` partitions with a dynamic
   overwrite, gathered by pickup month so that few files are written.

A batch replayed after a stop sees the same earlier batches (those with a
lower id) and rewrites the same partitions with the same rows, and the
checkpoint records which files each batch read, so stopping and restarting
at any point neither loses nor repeats rows.  When an emission-factor table
is given, the batch's enriched trips and its CO2 totals per colour, year and
month are written beside the cleaned trips; totals are kept as per-batch
deltas, so late rows update the month of their pickup when the deltas are
summed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabcarbon.operators.cleaning import DEFAULT_RULES, CleaningRules, keeps_all
from cabcarbon.operators.enrich import enrich_trips
from cabcarbon.operators.totals import co2_totals_by_year_month
from cabcarbon.schema import (
    COLOURS,
    ENRICHED_COLUMNS,
    ENRICHED_FIELDS,
    TRIP_COLUMNS,
    TRIP_FIELDS,
    struct_type,
)
from cabcarbon.session import fresh_folder, unsorted_writes
from cabcarbon.sources.monthly import LoadedFile, loaded_rows, monthly_file, require_read, store_files
from cabcarbon.sources.tables import path_missing

# The stored cleaned trips: trip columns plus their partition columns.
CLEAN_TABLE_SCHEMA = struct_type(TRIP_FIELDS + (("batch_id", "bigint"), ("pickup_month", "string")))

ARRIVING_FILE = "path string, modificationTime timestamp, length bigint, content binary"
FILE_STATUS = "batch_id bigint, path string, status string"


def _pickup_month():
    return F.substring(F.col("pickup_datetime").cast("string"), 1, 7).alias("pickup_month")


def _pickup_day():
    return F.unix_date(F.col("pickup_datetime").cast("date"))


def _zero_normalised(name: str, sql_type: str):
    # -0.0 and 0.0 are one trip; store the canonical 0.0.
    c = F.col(name)
    if sql_type == "double":
        return F.when(c == 0, F.lit(0.0)).otherwise(c).alias(name)
    return c


class TripFileStream:
    """A restartable stream from ``watch_dir`` into tables under ``out_root``.

    ``watch_dir`` receives monthly files (or folders of part files) named
    ``{colour}_tripdata_{YYYY}-{MM}.parquet``, at any depth; files with other
    names are ignored.  ``max_files`` bounds the files that one micro-batch
    reads.  Outputs: ``clean`` (cleaned, deduplicated trips), ``files`` (each
    file's status), and with ``factors`` also ``enriched`` and
    ``totals_delta``.  Progress lives in ``out_root/checkpoint``.
    """

    def __init__(self, spark: SparkSession, watch_dir: str, out_root: str, factors: DataFrame | None = None,
                 colours=COLOURS, rules: CleaningRules = DEFAULT_RULES, max_files: int = 64):
        self.spark = spark
        self.watch_dir = watch_dir.rstrip("/")
        self.out_root = out_root.rstrip("/")
        self.factors = factors
        self.colours = tuple(colours)
        self.rules = rules
        self.max_files = max_files

    @property
    def checkpoint(self) -> str:
        return f"{self.out_root}/checkpoint"

    def _path(self, table: str) -> str:
        return f"{self.out_root}/{table}"

    def arriving_files(self) -> DataFrame:
        """Paths of arriving files as a stream; their contents are not read."""
        return (self.spark.readStream.format("binaryFile").schema(ARRIVING_FILE)
                .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", self.max_files)
                .load(self.watch_dir).select("path"))

    def _load_batch(self, paths: DataFrame) -> list[LoadedFile]:
        """The batch's monthly files, each decoded once into the shared checkpoint folder."""
        files = [monthly_file(r.path) for r in paths.collect()]
        loaded = store_files(self.spark, [f for f in files if f and f.taxi_type in self.colours],
                             fresh_folder(self.spark, "arrived-files"))
        require_read(loaded)
        return loaded

    def _read_batch(self, paths: DataFrame, batch_id: int) -> DataFrame:
        """Conformed rows of the batch's files, whose statuses are stored."""
        loaded = self._load_batch(paths)
        status = self.spark.createDataFrame([(batch_id, f.file.path, f.status) for f in loaded], FILE_STATUS)
        self._write_partition(status.coalesce(1), "files")
        return loaded_rows(self.spark, loaded)

    def _write_partition(self, df: DataFrame, table: str, *partitions: str) -> None:
        with unsorted_writes(self.spark):
            (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id", *partitions).parquet(self._path(table)))

    def _earlier_trips(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Cleaned trips of earlier batches from the colours' pickup days that ``batch`` touches, or None."""
        try:
            stored = self.spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(self._path("clean"))
        except AnalysisException as error:
            if path_missing(error):  # no batch has been written yet
                return None
            raise
        # One row per colour and calendar day.  A file's few stray trips touch whole months, but few days of them.
        touched = batch.select("taxi_type", _pickup_month(), _pickup_day().alias("pickup_day")).distinct().collect()
        months = {r.pickup_month for r in touched}
        month = F.col("pickup_month")
        wanted = month.isin([m for m in months if m is not None])
        if None in months:
            wanted = wanted | month.isNull()
        days = self.spark.createDataFrame([(r.taxi_type, r.pickup_day) for r in touched], "colour string, day int")
        return (stored.filter((F.col("batch_id") < batch_id) & wanted)
                .join(F.broadcast(days), (F.col("taxi_type") == F.col("colour")) & _pickup_day().eqNullSafe(F.col("day")), "leftsemi"))

    def _store_new_trips(self, batch: DataFrame, batch_id: int) -> None:
        earlier = self._earlier_trips(batch, batch_id)
        kept = batch.filter(keeps_all(self.rules)).select(*[_zero_normalised(n, t) for n, t in TRIP_FIELDS])
        rows = kept.withColumn("known", F.lit(False))
        if earlier is not None:
            rows = rows.unionByName(earlier.select(*TRIP_COLUMNS, F.lit(True).alias("known")))
        new = rows.groupBy(*TRIP_COLUMNS).agg(F.max("known").alias("known")).filter("NOT known")
        gathered = new.select(*TRIP_COLUMNS, _pickup_month(), F.lit(batch_id).alias("batch_id")).hint("rebalance", F.col("pickup_month"))
        self._write_partition(gathered, "clean", "pickup_month")

    def _store_derived(self, batch_id: int) -> None:
        new_rows = (self.spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(self._path("clean"))
                    .filter(F.col("batch_id") == batch_id).select(*TRIP_COLUMNS))
        enriched = enrich_trips(new_rows, self.factors)
        self._write_partition(enriched.withColumn("batch_id", F.lit(batch_id)), "enriched")
        delta = co2_totals_by_year_month(enriched)
        self._write_partition(delta.withColumn("batch_id", F.lit(batch_id)), "totals_delta")

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._store_new_trips(self._read_batch(batch, batch_id), batch_id)
        if self.factors is not None:
            self._store_derived(batch_id)

    def start(self, available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
        """Start (or restart from the checkpoint).

        ``available_now`` processes every file present and then stops;
        otherwise the stream keeps watching, triggering every
        ``processing_time``.
        """
        writer = (self.arriving_files().writeStream.foreachBatch(self._write_batch)
                  .option("checkpointLocation", self.checkpoint))
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif processing_time:
            writer = writer.trigger(processingTime=processing_time)
        return writer.start()

    def _read(self, table: str, columns) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self._path(table)).select(*columns)
        except AnalysisException as error:
            if path_missing(error):
                return None
            raise

    def cleaned_trips(self) -> DataFrame:
        """Every cleaned trip ingested so far, each once."""
        try:
            stored = self.spark.read.schema(CLEAN_TABLE_SCHEMA).parquet(self._path("clean"))
            return stored.select(*TRIP_COLUMNS)
        except AnalysisException as error:
            if path_missing(error):
                return self.spark.createDataFrame([], struct_type(TRIP_FIELDS))
            raise

    def file_statuses(self) -> DataFrame:
        """``path, status`` of every file met so far: loaded, or skipped as unreadable."""
        files = self._read("files", ("path", "status"))
        return self.spark.createDataFrame([], "path string, status string") if files is None else files

    def enriched_trips(self) -> DataFrame:
        """Every enriched trip ingested so far."""
        out = self._read("enriched", ENRICHED_COLUMNS)
        if out is None:
            return self.spark.createDataFrame([], struct_type(ENRICHED_FIELDS))
        return out

    def totals_by_year_month(self) -> DataFrame:
        """Trips and total kg per colour, year and month, over all batches."""
        deltas = self._read("totals_delta", ("taxi_type", "year", "month", "trips", "total_kg"))
        if deltas is None:
            return self.spark.createDataFrame(
                [], "taxi_type string, year bigint, month bigint, trips bigint, total_kg double")
        return (deltas.groupBy("taxi_type", "year", "month")
                .agg(F.sum("trips").cast("bigint").alias("trips"), F.sum("total_kg").alias("total_kg")))

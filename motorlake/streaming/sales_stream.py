"""Structured Streaming jobs over arriving sales rows and sales CSV files.

* :func:`start_country_model_totals` and :func:`start_year_engine_totals`
  keep report totals current while sales rows arrive as Parquet files (for
  example the files the loads append to ``consumer_data``).  The running
  totals live in the streaming state, saved in the checkpoint location, so a
  restarted query continues where it stopped.  There is no watermark: rows
  are never dropped for lateness, an older ``Year`` simply updates an older
  total.  Each trigger writes the complete totals as a new version of the
  output table (see :mod:`motorlake.sources.versions`); a replayed trigger
  finds its version recorded and writes nothing.
* :func:`start_csv_ingest` appends sales CSV files arriving in a folder to
  ``consumer_data``.  The stream lists arriving files (without reading
  them) and records which files each trigger took, so every file is taken
  once across restarts; each trigger reads its files with the CSV reader,
  so files without data rows are seen and set aside too.  The per-trigger append
  goes through :func:`motorlake.sources.journal.append_once`, so a trigger
  replayed after a stop does not append twice.  A file that fails a check
  adds no row and is recorded by name in ``rejected_uploads``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from motorlake.operators.ids import assign_consecutive_ids, materialize
from motorlake.operators.joins import MATCH_KEYS, lookup_join, with_match_keys
from motorlake.schemas import CONSUMER_DATA, CONSUMER_DATA_SCHEMA, SALES_FIELDS
from motorlake.sources import csv_files, journal, versions
from motorlake.sources import warehouse as wh

REJECTED_UPLOADS = "rejected_uploads"

REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), False),
    T.StructField("problem", T.StringType(), False),
    T.StructField("batch_token", T.StringType(), False),
])


def sales_rows(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None
               ) -> DataFrame:
    """Sales rows arriving as Parquet files in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(CONSUMER_DATA_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def country_model_totals(sales: DataFrame) -> DataFrame:
    """Running total of cars sold per (Country, Make, Model); NULL is a group."""
    return sales.groupBy("Country", "Make", "Model").agg(
        F.sum(F.col("Sales_Volume").cast("bigint")).alias("total_cars")
    )


def year_engine_totals(sales: DataFrame, cars: DataFrame) -> DataFrame:
    """Running volume per sales Year and Engine_Type against a fixed catalogue.

    The catalogue is reduced to one row per (Make, Model, Engine_Type) with
    its row count ``n``, so a sale adds ``volume * n`` for each engine type
    of its model - the fan-out of the pair join without building the pairs.
    """
    per_engine = with_match_keys(cars).groupBy("Make", "Model", "Engine_Type").agg(
        F.count(F.lit(1)).alias("n")
    )
    joined = lookup_join(with_match_keys(sales), per_engine, MATCH_KEYS)
    return joined.groupBy("Year", "Engine_Type").agg(
        F.sum(F.col("Sales_Volume").cast("bigint") * F.col("n")).alias("total")
    )


def _publish_totals(output_dir: str, checkpoint_location: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Trigger numbers start anew with each checkpoint.
        token = f"{checkpoint_location}:{batch_id}"
        if versions.has_token(spark, output_dir, token):
            # Replayed after a stop: the version is there, but Spark still needs the state this trigger computes.
            batch.write.format("noop").mode("overwrite").save()
        else:
            versions.publish(spark, batch, output_dir, token)
    return write


def read_totals(spark: SparkSession, output_dir: str) -> DataFrame | None:
    """The newest totals written by a totals stream."""
    return versions.read_latest(spark, output_dir)


def start_totals(totals: DataFrame, output_dir: str, checkpoint_location: str,
                 available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Keep ``totals`` (a streaming aggregate) written to ``output_dir`` as it changes."""
    writer = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(_publish_totals(output_dir, checkpoint_location))
    )
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_country_model_totals(spark: SparkSession, source_dir: str, output_dir: str,
                               checkpoint_location: str, max_files_per_trigger: int | None = None,
                               available_now: bool = False) -> StreamingQuery:
    """Stream the per-country, per-model totals of arriving sales rows into ``output_dir``."""
    stream = sales_rows(spark, source_dir, max_files_per_trigger)
    return start_totals(country_model_totals(stream), output_dir, checkpoint_location,
                        available_now)


def start_year_engine_totals(spark: SparkSession, source_dir: str, cars: DataFrame,
                             output_dir: str, checkpoint_location: str,
                             max_files_per_trigger: int | None = None,
                             available_now: bool = False) -> StreamingQuery:
    """Stream yearly volume per engine type of arriving sales rows into ``output_dir``."""
    stream = sales_rows(spark, source_dir, max_files_per_trigger)
    return start_totals(year_engine_totals(stream, cars), output_dir, checkpoint_location,
                        available_now)


def _checked_sales(batch: DataFrame) -> DataFrame:
    """Typed sales rows with per-row problem flags."""
    return csv_files.checked_rows(batch, SALES_FIELDS, _SALES_VALUES)


_SALES_VALUES = T.StructType(CONSUMER_DATA_SCHEMA.fields[1:])


DEFAULT_FILES_PER_TRIGGER = 1000

# The fixed schema of Spark's binaryFile source; only ``path`` is selected,
# so file contents are never read by the listing stream.
_FILE_LISTING = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])


def arriving_files(spark: SparkSession, upload_dir: str,
                   max_files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Paths of files arriving in ``upload_dir``, as a stream (file contents are not read)."""
    return (
        spark.readStream.format("binaryFile").schema(_FILE_LISTING)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(upload_dir)
        .select("path")
    )


def _ingest_batch(warehouse: str, source: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        token = f"{source}:{batch_id}"
        if journal.is_done(spark, warehouse, token + ":rejected"):  # the last write of a batch
            return
        # One row per file of this trigger, bounded by maxFilesPerTrigger.
        paths = [r["path"] for r in batch.collect()]
        if not paths:
            journal.append_once(spark, warehouse, CONSUMER_DATA, token,
                                lambda _base: spark.createDataFrame([], CONSUMER_DATA_SCHEMA))
            return
        raw = csv_files.read_csv_fields(spark, paths, SALES_FIELDS)
        checked = _checked_sales(raw)
        arrived = spark.createDataFrame([(p,) for p in paths], "file_name string")
        per_file = checked.groupBy("file_name").agg(
            F.max(F.col("too_many").cast("int")).alias("too_many"),
            F.max(F.col("not_number").cast("int")).alias("not_number"),
        )
        verdicts = arrived.join(per_file, "file_name", "left").select(
            "file_name",
            F.when(F.col("too_many").isNull(), F.lit("no_data_rows"))
            .when(F.col("too_many") == 1, F.lit("too_many_fields"))
            .when(F.col("not_number") == 1, F.lit("not_a_number")).alias("problem"),
        )
        # Stored, as both appends use it several times and each use would check all lines again.
        bad_files = materialize(verdicts.where(F.col("problem").isNotNull()))
        good = checked.join(F.broadcast(bad_files.select("file_name")), "file_name", "left_anti")

        def build(base: int) -> DataFrame:
            numbered = assign_consecutive_ids(
                good, [F.col("file_name"), F.col("_position")], "Id",
                base=F.lit(base).cast("bigint"),
            )
            return numbered.select(*CONSUMER_DATA_SCHEMA.names)

        journal.append_once(spark, warehouse, CONSUMER_DATA, token, build)
        rejected = bad_files.select("file_name", "problem", F.lit(token).alias("batch_token"))
        journal.append_once(spark, warehouse, REJECTED_UPLOADS, token + ":rejected",
                            lambda _base: rejected)
    return handle


def start_csv_ingest(spark: SparkSession, upload_dir: str, warehouse: str,
                     checkpoint_location: str, query_name: str = "sales_csv_ingest",
                     max_files_per_trigger: int | None = None,
                     available_now: bool = False) -> StreamingQuery:
    """Append every sales CSV file arriving in ``upload_dir`` to ``consumer_data`` once."""
    wh.create_table(spark, warehouse, CONSUMER_DATA, CONSUMER_DATA_SCHEMA)
    stream = arriving_files(spark, upload_dir, max_files_per_trigger or DEFAULT_FILES_PER_TRIGGER)
    writer = (
        stream.writeStream.option("checkpointLocation", checkpoint_location)
        .foreachBatch(_ingest_batch(warehouse, f"{query_name}:{checkpoint_location}"))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Batch jobs that write their results: text exports and typed tables with quarantine.

Each `write_*` function takes its input and an output folder and fails when
the folder already exists.  The `(spark, base_dir)` functions run the job
into a fresh folder under the shared checkpoint folder and return what was
written, read back, so a caller sees exactly the stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.operators import aggregates as agg
from gridpulse.operators import archive as ar
from gridpulse.operators import clicks as ck
from gridpulse.operators import outages as og
from gridpulse.session import work_dir
from gridpulse.sinks.text import day_entity_key, read_tuple_text, write_tsv, write_tuple_text
from gridpulse.sources import tables as tb

# ---- archive coefficient export ---------------------------------------------------------


def archive_coefficient_lines(archive: DataFrame, legacy: bool = False) -> DataFrame:
    """Daily coefficient per feeder keyed `yyyyMMdd_<entity>`."""
    records = ar.archive_outages_legacy(archive) if legacy else ar.archive_outages(archive)
    daily = agg.daily_coefficient(ar.with_archive_units(records, legacy=legacy), "entity_id")
    return daily.select(day_entity_key("day", "entity_id").alias("key"), "coefficient")


def write_archive_coefficients(archive: DataFrame, path: str, legacy: bool = False) -> None:
    """Writes `(yyyyMMdd_<entity>,<coefficient>)` lines to a new folder."""
    write_tuple_text(archive_coefficient_lines(archive, legacy), "key", "coefficient", path)


def archive_coefficient_export(spark: SparkSession, base_dir: str, legacy: bool = False) -> DataFrame:
    path = f"{work_dir(spark, 'archive-coefficients')}/out"
    write_archive_coefficients(tb.outage_archive(spark, base_dir), path, legacy)
    return read_tuple_text(spark, path)


def archive_coefficient_export_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    return archive_coefficient_export(spark, base_dir, legacy=True)


# ---- category frequency report --------------------------------------------------------------


def write_category_report(archive: DataFrame, path: str) -> None:
    """Writes `category<TAB>row_count` lines, most frequent first, to a new folder."""
    ranked = agg.frequency_ranking(agg.category_frequency(ar.archive_categories(archive)))
    write_tsv(ranked.orderBy("freq_rank"), ["category", "row_count"], path)


def _category_lines(spark: SparkSession, path: str) -> DataFrame:
    count_text = F.substring_index(F.col("value"), "\t", -1)
    return spark.read.text(path).select(
        F.expr("left(value, length(value) - length(substring_index(value, '\t', -1)) - 1)").alias("category"),
        count_text.cast("bigint").alias("row_count"),
    )


def read_category_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report as freq_rank, category, row_count."""
    return agg.frequency_ranking(_category_lines(spark, path))


def category_frequency_report(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'category-report')}/out"
    write_category_report(tb.outage_archive(spark, base_dir), path)
    return read_category_report(spark, path)


# ---- both archive reports, from text files to text files -----------------------------------


def write_archive_reports(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Reads archive text files and writes the reports `coefficient` and `category` into a new folder."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(output_path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileExistsError(output_path)
    archive = tb.read_text_lines(spark, input_path)
    write_archive_coefficients(archive, f"{output_path}/coefficient")
    write_category_report(archive, f"{output_path}/category")


def read_archive_reports(spark: SparkSession, path: str) -> DataFrame:
    """Written reports as report, entry, amount."""
    daily = read_tuple_text(spark, f"{path}/coefficient").select(
        F.lit("coefficient").alias("report"), day_entity_key("day", "entity_id").alias("entry"),
        F.col("coefficient").alias("amount"))
    return daily.unionByName(_category_lines(spark, f"{path}/category").select(
        F.lit("category").alias("report"), F.col("category").alias("entry"), F.col("row_count").cast("double").alias("amount")))


# ---- ingest with quarantine -------------------------------------------------------------------
#
# An ingest job parses its input once and writes one dataset partitioned by
# `outcome`: `outcome=accepted` is the typed table, `outcome=rejected` the
# quarantine.  Columns that do not apply to an outcome are null, which
# Parquet stores at almost no cost; readers select one partition, so only
# that folder is scanned.

ACCEPTED = "accepted"
REJECTED = "rejected"

CLICK_TYPED = ck.CLICK_COLUMNS
CLICK_QUARANTINE = ["msg_id", "payload", "reason"]
OUTAGE_TYPED = ["msg_id", "arrival_ts", "household_id", "region", "off_ts", "on_ts", "status", "duration_s"]
OUTAGE_QUARANTINE = ["msg_id", "payload", "reason"]
ARCHIVE_TYPED = ["entity_id", "category", "off_ts", "on_ts", "source_file"]
ARCHIVE_QUARANTINE = ["line", "source_file", "reason"]


def _write_triaged(triaged: DataFrame, typed: list[str], quarantine: list[str], path: str) -> None:
    accepted = F.col("reason").isNull()
    columns = []
    for name in dict.fromkeys(typed + quarantine):
        if name in typed and name in quarantine:
            columns.append(F.col(name))
        elif name in typed:
            columns.append(F.when(accepted, F.col(name)).alias(name))
        else:
            columns.append(F.when(~accepted, F.col(name)).alias(name))
    outcome = F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(REJECTED)).alias("outcome")
    triaged.select(*columns, outcome).write.mode("errorifexists").partitionBy("outcome").parquet(path)


def read_outcome(spark: SparkSession, path: str, outcome: str, columns: list[str]) -> DataFrame:
    """One side of an ingest: the typed table (accepted) or the quarantine (rejected)."""
    return spark.read.parquet(path).where(F.col("outcome") == outcome).select(*columns)


def write_click_ingest(messages: DataFrame, path: str) -> None:
    """Typed clicks and rejected messages from one pass over the messages."""
    _write_triaged(ck.triage_clicks(messages), CLICK_TYPED, CLICK_QUARANTINE, path)


def write_outage_ingest(messages: DataFrame, path: str) -> None:
    """Clean outages and every other message (with a reason) from one pass."""
    _write_triaged(og.triage_outages(messages), OUTAGE_TYPED, OUTAGE_QUARANTINE, path)


def write_archive_ingest(archive: DataFrame, path: str) -> None:
    """Usable archive records and the other lines (with a reason) from one pass."""
    _write_triaged(ar.triage_archive(archive), ARCHIVE_TYPED, ARCHIVE_QUARANTINE, path)


def click_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'click-ingest')}/clicks"
    write_click_ingest(tb.click_messages(spark, base_dir), path)
    return read_outcome(spark, path, ACCEPTED, CLICK_TYPED)


def outage_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'outage-ingest')}/outages"
    write_outage_ingest(tb.outage_messages(spark, base_dir), path)
    return read_outcome(spark, path, ACCEPTED, OUTAGE_TYPED)


def archive_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    path = f"{work_dir(spark, 'archive-ingest')}/records"
    write_archive_ingest(tb.outage_archive(spark, base_dir), path)
    return read_outcome(spark, path, ACCEPTED, ARCHIVE_TYPED)

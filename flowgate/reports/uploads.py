"""Reports over the upload log: what the landing area held, replaced files, daily activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgate.reports.quality import utc_wall_clock
from flowgate.sources.landing import latest_uploads, present_files


def snapshot(uploads: DataFrame, lines: DataFrame, as_of: datetime) -> DataFrame:
    """Files present at ``as_of`` with the upload their content came from and its line count.

    Line counts are aggregated per upload before the join, so only one row per
    upload meets the (small) list of present files.
    """
    present = present_files(uploads, as_of)
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("lines"))
    return present.join(counts, "upload_id", "left").select(
        "file_name", "upload_id", "source_name", "uploaded_at", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")
    )


def replaced_files(uploads: DataFrame) -> DataFrame:
    """File names uploaded two or more times: first and current upload, and whether it is deleted."""
    first = F.min_by(F.col("upload_id"), F.struct("uploaded_at", "upload_id"))
    latest = latest_uploads(uploads)
    firsts = uploads.groupBy("file_name").agg(first.alias("first_upload_id"))
    return (
        latest.where(F.col("uploads") >= 2)
        .join(firsts, "file_name")
        .select(
            "file_name",
            F.col("uploads").cast("bigint").alias("uploads"),
            "first_upload_id",
            F.col("upload_id").alias("current_upload_id"),
            F.col("deleted_at").isNotNull().alias("current_deleted"),
        )
    )


def daily_activity(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Per UTC day and operator (null is a group): uploads, lines delivered and empty uploads."""
    counts = lines.groupBy("upload_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        uploads.join(counts, "upload_id", "left")
        .groupBy(F.to_date(utc_wall_clock(F.col("uploaded_at"))).alias("day"), F.col("uploaded_by"))
        .agg(
            F.count(F.lit(1)).alias("uploads"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("lines"),
            F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).cast("bigint").alias("empty_uploads"),
        )
    )

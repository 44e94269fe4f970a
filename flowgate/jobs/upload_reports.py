"""Reports over the upload log (``uploads``, ``upload_lines``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from flowgate.jobs.common import table
from flowgate.reports.uploads import daily_activity, replaced_files, snapshot

SNAPSHOT_TIME = datetime(2026, 4, 1, tzinfo=timezone.utc)

SNAPSHOT_SQL = """
WITH u AS (SELECT * FROM uploads WHERE uploaded_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'),
l AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) AS rk FROM u)
  WHERE rk = 1 AND (deleted_at IS NULL OR deleted_at > TIMESTAMPTZ '2026-04-01 00:00:00+00'))
SELECT l.file_name, l.upload_id, l.source_name, l.uploaded_at,
       CAST((SELECT count(*) FROM upload_lines x WHERE x.upload_id = l.upload_id) AS BIGINT) AS lines
FROM l
"""


def landing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files the landing area held on 2026-04-01 00:00 UTC and the upload each came from."""
    return snapshot(table(spark, data_dir, "uploads"), table(spark, data_dir, "upload_lines"), SNAPSHOT_TIME)


REPLACED_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS uploads,
       arg_min(upload_id, (uploaded_at, upload_id)) AS first_upload_id,
       arg_max(upload_id, (uploaded_at, upload_id)) AS current_upload_id,
       arg_max(deleted_at, (uploaded_at, upload_id)) IS NOT NULL AS current_deleted
FROM uploads GROUP BY file_name HAVING count(*) >= 2
"""


def replaced_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names uploaded more than once, whose later content replaces the earlier."""
    return replaced_files(table(spark, data_dir, "uploads"))


ACTIVITY_SQL = """
WITH n AS (SELECT upload_id, count(*) AS n FROM upload_lines GROUP BY upload_id)
SELECT CAST(timezone('UTC', uploaded_at) AS DATE) AS day, uploaded_by, CAST(count(*) AS BIGINT) AS uploads,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE n.n IS NULL) AS BIGINT) AS empty_uploads
FROM uploads LEFT JOIN n USING (upload_id)
GROUP BY 1, 2
"""


def upload_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and operator: uploads, lines delivered and empty uploads."""
    return daily_activity(table(spark, data_dir, "uploads"), table(spark, data_dir, "upload_lines"))

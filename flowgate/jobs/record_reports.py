"""Quality reports over the typed person records (``person_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.functions.text import code_form, email_form, name_form
from flowgate.jobs.common import table
from flowgate.operators.validation import STANDARD_CHECKS, validate
from flowgate.reports.duplicates import exact_copies, similar_names, spelling_variants
from flowgate.reports.offices import office_match
from flowgate.reports.quality import code_counts, completeness_profile, daily_quality, rejection_rate, utc_wall_clock
from flowgate.reports.sketches import approx_distinct, approx_quartiles


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "person_records")


_FAILS = "(office IS NULL OR trim(office, ' ') = '' OR age IS NULL OR name IS NULL)"

CODE_COUNTS_SQL = """
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE office IS NULL OR trim(office, ' ') = '') AS office_empty,
         count(*) FILTER (WHERE age IS NULL) AS age_null,
         count(*) FILTER (WHERE name IS NULL) AS name_null
  FROM person_records)
SELECT code, CAST(rows AS BIGINT) AS rows, rows / total AS share FROM (
  SELECT 'ERR_OFFICE_EMPTY' AS code, office_empty AS rows, total FROM c
  UNION ALL SELECT 'ERR_AGE_NULL', age_null, total FROM c
  UNION ALL SELECT 'ERR_NAME_NULL', name_null, total FROM c)
WHERE rows > 0
"""


def rejection_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying each standard code and their share of all input rows."""
    return code_counts(_records(spark, data_dir), STANDARD_CHECKS)


RATE_BY_OFFICE_SQL = f"""
SELECT office, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_FAILS}) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE {_FAILS}) / count(*) AS rejected_share
FROM person_records GROUP BY office
"""


def rejection_rate_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office value exactly as sent (null is one group): rows, rejected and their share."""
    return rejection_rate(_records(spark, data_dir), STANDARD_CHECKS, ["office"]).select(
        "office", "rows", "rejected", "rejected_share"
    )


RATE_BY_BATCH_SQL = f"""
SELECT batch_id, min(landed_at) AS landed_from, max(landed_at) AS landed_to, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_FAILS}) AS BIGINT) AS rejected,
       count(*) FILTER (WHERE {_FAILS}) / count(*) AS rejected_share
FROM person_records GROUP BY batch_id
"""


def rejection_rate_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: first and last landing time, rows, rejected and their share."""
    extra = [F.min("landed_at").alias("landed_from"), F.max("landed_at").alias("landed_to")]
    return rejection_rate(_records(spark, data_dir), STANDARD_CHECKS, ["batch_id"], extra=extra).select(
        "batch_id", "landed_from", "landed_to", "rows", "rejected", "rejected_share"
    )


DAILY_TREND_SQL = f"""
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {_FAILS}) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE office IS NULL OR trim(office, ' ') = '') AS BIGINT) AS office_empty,
       CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS age_null,
       CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS name_null
FROM person_records GROUP BY 1
"""


def daily_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: rows, rejected, and rows carrying each standard code."""
    return daily_quality(_records(spark, data_dir), STANDARD_CHECKS, "landed_at")


def _profile_sql() -> str:
    text = ("name", "office", "email", "notes")
    other = ("batch_id", "landed_at", "age", "address", "tags", "score", "active", "updated_at")
    order = ("batch_id", "landed_at", "name", "age", "office", "email", "address", "tags", "score", "active",
             "updated_at", "notes")
    parts = []
    for c in order:
        blanks = (f"CAST(count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '') AS BIGINT)"
                  if c in text else "CAST(NULL AS BIGINT)")
        assert c in text or c in other
        parts.append(
            f"SELECT '{c}' AS column, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, {blanks} AS blanks, "
            f"CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values FROM person_records"
        )
    return "\nUNION ALL\n".join(parts)


COMPLETENESS_SQL = _profile_sql()


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: nulls, blank text (text columns only) and exact distinct non-null values."""
    return completeness_profile(_records(spark, data_dir))


EXACT_COPIES_SQL = """
SELECT batch_id, name, office, email, CAST(count(*) AS BIGINT) AS copies
FROM person_records
GROUP BY batch_id, landed_at, name, age, office, email, address, tags, score, active, updated_at, notes
HAVING count(*) >= 2
"""


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of records identical in every column, with how many copies arrived."""
    return exact_copies(_records(spark, data_dir), ["batch_id", "name", "office", "email"])


SPELLING_VARIANTS_SQL = """
WITH k AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(name)), ' {2,}', ' ', 'g'), ' ') AS norm_name,
         lower(trim(email, ' ')) AS norm_email, name, email, batch_id
  FROM person_records
  WHERE NOT (office IS NULL OR trim(office, ' ') = '') AND age IS NOT NULL AND name IS NOT NULL)
SELECT norm_name, norm_email, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (name, email)) AS BIGINT) AS variants, CAST(count(DISTINCT batch_id) AS BIGINT) AS batches
FROM k
WHERE norm_name IS NOT NULL AND norm_name <> '' AND norm_email IS NOT NULL AND norm_email <> ''
GROUP BY norm_name, norm_email
HAVING count(DISTINCT (name, email)) >= 2
"""


def normalized_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted persons sent under several spellings of the same name and email."""
    accepted = validate(_records(spark, data_dir), STANDARD_CHECKS).accepted
    return spelling_variants(accepted, "name", "email", "batch_id", name_form, email_form)


OFFICE_MATCH_SQL = """
WITH r AS (
  SELECT CASE WHEN office IS NULL OR trim(office, ' ') = '' THEN 'MISSING'
              WHEN upper(trim(office, ' ')) IN (SELECT office_code FROM offices) THEN upper(trim(office, ' '))
              ELSE 'UNKNOWN' END AS office_code,
         office
  FROM person_records),
g AS (
  SELECT office_code, count(*) AS rows,
         count(DISTINCT office) + max(CASE WHEN office IS NULL THEN 1 ELSE 0 END) AS raw_forms
  FROM r GROUP BY office_code),
l AS (
  SELECT office_code, closed_on IS NOT NULL AS closed FROM offices
  UNION ALL SELECT 'UNKNOWN', NULL UNION ALL SELECT 'MISSING', NULL)
SELECT l.office_code, CAST(coalesce(g.rows, 0) AS BIGINT) AS rows, CAST(coalesce(g.raw_forms, 0) AS BIGINT) AS raw_forms,
       l.closed
FROM l LEFT JOIN g USING (office_code)
"""


def office_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows matched to each listed office, plus UNKNOWN and MISSING offices."""
    return office_match(_records(spark, data_dir), "office", table(spark, data_dir, "offices"))


def approx_distinct_names_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office value as sent: exact rows and an HLL estimate of distinct names."""
    return approx_distinct(_records(spark, data_dir), ["office"], "name", "approx_names")


def age_quantiles_by_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per office value as sent: count of known ages and approximate quartiles."""
    return approx_quartiles(_records(spark, data_dir), ["office"], "age").withColumnRenamed("n", "ages")


def near_duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accepted name forms in one office with trigram Jaccard similarity >= 0.8."""
    accepted = validate(_records(spark, data_dir), STANDARD_CHECKS).accepted
    # Normalise distinct (office, name) pairs only, not every row.
    raw = accepted.select(code_form(F.col("office")).alias("office"), F.col("name")).distinct()
    forms = raw.select("office", name_form(F.col("name")).alias("form")).where(F.length("form") >= 3)
    return similar_names(forms, "office", "form", 0.8)


LATE_AFTER_SECONDS = 86_400
"""A record is late when the sender changed it more than a day before it landed."""

LATE_RECORDS_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE epoch(landed_at) - epoch(updated_at) > 86400) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE epoch(landed_at) - epoch(updated_at) > 86400) / count(*) AS late_share,
       CAST(max(CASE WHEN epoch(landed_at) - epoch(updated_at) > 86400
                     THEN floor((epoch(landed_at) - epoch(updated_at)) / 86400) END) AS BIGINT) AS max_days_late
FROM person_records GROUP BY batch_id
"""


def late_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivery batch: rows, rows changed by the sender more than a day before landing, and
    the largest lag in whole days; late corrections are told apart from fresh records."""
    records = _records(spark, data_dir)
    lag = F.unix_micros("landed_at") / 1_000_000 - F.unix_micros("updated_at") / 1_000_000
    late = F.coalesce(lag > F.lit(LATE_AFTER_SECONDS), F.lit(False))
    return records.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(late, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        (F.sum(F.when(late, 1).otherwise(0)) / F.count(F.lit(1))).alias("late_share"),
        F.max(F.when(late, F.floor(lag / F.lit(LATE_AFTER_SECONDS)))).cast("bigint").alias("max_days_late"),
    )


CLOSED_OFFICE_SQL = """
SELECT o.office_code, CAST(timezone('UTC', p.landed_at) AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows
FROM person_records p JOIN offices o ON upper(trim(p.office, ' ')) = o.office_code
WHERE o.closed_on IS NOT NULL AND CAST(timezone('UTC', p.landed_at) AS DATE) > o.closed_on
GROUP BY 1, 2
"""


def closed_office_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records still landing for offices after their closing day, per office and UTC landing day.

    Records are first reduced to (sent office, landing day) counts, so only that small table
    meets the office list.
    """
    records = _records(spark, data_dir)
    offices = table(spark, data_dir, "offices").where(F.col("closed_on").isNotNull())
    per_day = records.groupBy(F.col("office").alias("raw"), F.to_date(utc_wall_clock(F.col("landed_at"))).alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    matched = per_day.join(offices, code_form(F.col("raw")) == F.col("office_code")).where(F.col("day") > F.col("closed_on"))
    return matched.groupBy("office_code", "day").agg(F.sum("n").cast("bigint").alias("rows"))

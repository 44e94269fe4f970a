"""Validation jobs over the typed person records (``person_records``).

The standard rules are: office notEmpty, age notNull, name notNull.  notNull
fails on null; notEmpty fails on null or text made only of U+0020 spaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.context import RunContext
from flowgate.functions.rules import column_rule, lookup_rule, unique_rule
from flowgate.functions.text import code_form
from flowgate.jobs.common import PERSON_SOURCE, stored_spec, table
from flowgate.operators.fields import add_fields
from flowgate.operators.validation import (
    CODES_COLUMN,
    STANDARD_CHECKS,
    Check,
    checks_from_spec,
    validate,
)
from flowgate.plans.dataflow import build
from flowgate.plans.spec import StepSpec, parse_spec
from flowgate.plans.steps import step_function
from flowgate.reports.quality import code_counts, failures_per_check
from flowgate.results import display, joined_codes


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "person_records")


# --- rejected rows and their reasons -------------------------------------------------

REJECTED_WITH_REASONS_SQL = """
SELECT batch_id, name, age, office,
       concat_ws(', ',
         CASE WHEN office IS NULL OR trim(office, ' ') = '' THEN 'ERR_OFFICE_EMPTY' END,
         CASE WHEN age IS NULL THEN 'ERR_AGE_NULL' END,
         CASE WHEN name IS NULL THEN 'ERR_NAME_NULL' END) AS error_text
FROM person_records
WHERE office IS NULL OR trim(office, ' ') = '' OR age IS NULL OR name IS NULL
"""


def rejected_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records failing the standard rules, with their codes joined by ', '."""
    split = validate(_records(spark, data_dir), STANDARD_CHECKS)
    return split.rejected.select("batch_id", "name", "age", "office", joined_codes(F.col(CODES_COLUMN)).alias("error_text"))


VALIDATION_SPLIT_SQL = """
WITH v AS (
  SELECT batch_id, name, age, office,
         list_filter([
           CASE WHEN office IS NULL OR trim(office, ' ') = '' THEN 'ERR_OFFICE_EMPTY' END,
           CASE WHEN age IS NULL THEN 'ERR_AGE_NULL' END,
           CASE WHEN name IS NULL THEN 'ERR_NAME_NULL' END], lambda x: x IS NOT NULL) AS codes
  FROM person_records)
SELECT CASE WHEN len(codes) = 0 THEN 'validation_ok' ELSE 'validation_ko' END AS dataset,
       codes, batch_id, name, age, office
FROM v
"""


def validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ``validate_fields`` step and list every row with the dataset it was published in."""
    step = StepSpec("validate_fields", "validation", {
        "input": PERSON_SOURCE,
        "validations": [{"field": c.field, "validations": [c.rule]} for c in STANDARD_CHECKS],
    })
    published = step_function("validate_fields")(step, {PERSON_SOURCE: _records(spark, data_dir)}, RunContext())
    cols = ["batch_id", "name", "age", "office"]
    ok = published["validation_ok"].select(F.lit("validation_ok").alias("dataset"),
                                           F.array().cast("array<string>").alias("codes"), *cols)
    ko = published["validation_ko"].select(F.lit("validation_ko").alias("dataset"), F.col(CODES_COLUMN).alias("codes"),
                                           *cols)
    return ok.unionByName(ko)


def accepted_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted set: records passing every standard rule, plus the run stamp ``dt``."""
    return validate(_records(spark, data_dir), STANDARD_CHECKS).accepted


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected set: records failing a standard rule, with their codes and the run stamp."""
    return validate(_records(spark, data_dir), STANDARD_CHECKS).rejected


def stamp_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per published set: rows, distinct ``dt`` values (1) and that shared run time."""
    split = validate(_records(spark, data_dir), STANDARD_CHECKS)

    def summary(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("dt").alias("dt_values"),
            F.max("dt").alias("dt"),
        ).select(F.lit(name).alias("dataset"), "rows", "dt_values", "dt")

    return summary("validation_ok", split.accepted).unionByName(summary("validation_ko", split.rejected))


ALL_CODES_CHECKS = (
    Check("name", "notNull"),
    Check("name", "notEmpty"),
    Check("office", "notEmpty"),
    Check("office", "notNull"),
    Check("age", "notNull"),
    Check("email", "notEmpty"),
)

ERROR_CODE_ARRAYS_SQL = """
WITH v AS (
  SELECT batch_id, name, office, age, email,
         list_filter([
           CASE WHEN name IS NULL THEN 'ERR_NAME_NULL' END,
           CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN 'ERR_NAME_EMPTY' END,
           CASE WHEN office IS NULL OR trim(office, ' ') = '' THEN 'ERR_OFFICE_EMPTY' END,
           CASE WHEN office IS NULL THEN 'ERR_OFFICE_NULL' END,
           CASE WHEN age IS NULL THEN 'ERR_AGE_NULL' END,
           CASE WHEN email IS NULL OR trim(email, ' ') = '' THEN 'ERR_EMAIL_EMPTY' END], lambda x: x IS NOT NULL)
           AS arraycoderrorbyfield
  FROM person_records)
SELECT * FROM v WHERE len(arraycoderrorbyfield) > 0
"""


def error_code_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows under six overlapping rules, with every failed code in declared order."""
    rejected = validate(_records(spark, data_dir), ALL_CODES_CHECKS).rejected
    return rejected.select("batch_id", "name", "office", "age", "email", CODES_COLUMN)


ERROR_TEXT_SQL = """
WITH v AS (
  SELECT batch_id, name, office, age,
         concat_ws(', ',
           CASE WHEN name IS NULL THEN 'ERR_NAME_NULL' END,
           CASE WHEN name IS NULL OR trim(name, ' ') = '' THEN 'ERR_NAME_EMPTY' END,
           CASE WHEN office IS NULL OR trim(office, ' ') = '' THEN 'ERR_OFFICE_EMPTY' END,
           CASE WHEN office IS NULL THEN 'ERR_OFFICE_NULL' END,
           CASE WHEN age IS NULL THEN 'ERR_AGE_NULL' END,
           CASE WHEN email IS NULL OR trim(email, ' ') = '' THEN 'ERR_EMAIL_EMPTY' END) AS error_text
  FROM person_records)
SELECT * FROM v WHERE error_text <> ''
"""


def error_text_of_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-rule rejected rows with their code arrays rendered as one string."""
    rejected = validate(_records(spark, data_dir), ALL_CODES_CHECKS).rejected
    return rejected.select("batch_id", "name", "office", "age", joined_codes(F.col(CODES_COLUMN)).alias("error_text"))


NESTED_CITY_SQL = """
WITH v AS (
  SELECT batch_id, address,
         list_filter([
           CASE WHEN address.city IS NULL OR trim(address.city, ' ') = '' THEN 'ERR_ADDRESS.CITY_EMPTY' END,
           CASE WHEN address.city IS NULL THEN 'ERR_ADDRESS.CITY_NULL' END], lambda x: x IS NOT NULL) AS codes
  FROM person_records)
SELECT * FROM v WHERE len(codes) > 0
"""


def nested_city_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of ``address.city`` notEmpty then notNull; a null address fails both."""
    checks = [Check("address.city", "notEmpty"), Check("address.city", "notNull")]
    rejected = validate(_records(spark, data_dir), checks).rejected
    return rejected.select("batch_id", "address", F.col(CODES_COLUMN).alias("codes"))


NOT_NULL_FIELDS = ("name", "age", "office", "email", "address", "tags", "score", "active", "updated_at", "notes")
NOT_EMPTY_FIELDS = ("name", "office", "email", "notes", "address.city", "age", "active")


def _failure_count_sql(fields, rule_sql, suffix) -> str:
    parts = [
        f"SELECT '{f}' AS field, 'ERR_{f.upper()}_{suffix}' AS code, "
        f"CAST(count(*) FILTER (WHERE {rule_sql(f)}) AS BIGINT) AS failures FROM person_records"
        for f in fields
    ]
    return "\nUNION ALL\n".join(parts)


NOT_NULL_FAILURES_SQL = _failure_count_sql(NOT_NULL_FIELDS, lambda f: f"{f} IS NULL", "NULL")
NOT_EMPTY_FAILURES_SQL = _failure_count_sql(
    NOT_EMPTY_FIELDS,
    lambda f: f"{f} IS NULL" if f in ("age", "active") else f"{f} IS NULL OR trim({f}, ' ') = ''",
    "EMPTY",
)


def not_null_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """notNull applied alone to columns of every type: rows failing it, with the code it gives."""
    checks = [Check(f, "notNull") for f in NOT_NULL_FIELDS]
    return failures_per_check(_records(spark, data_dir), checks)


def not_empty_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """notEmpty applied alone to text, number, boolean and nested text fields."""
    checks = [Check(f, "notEmpty") for f in NOT_EMPTY_FIELDS]
    return failures_per_check(_records(spark, data_dir), checks)


UNKNOWN_RULES_SQL = """
SELECT code, rows FROM (
  SELECT 'ERR_OFFICE_EMPTY' AS code,
         CAST(count(*) FILTER (WHERE office IS NULL OR trim(office, ' ') = '') AS BIGINT) AS rows
  FROM person_records
  UNION ALL
  SELECT 'ERR_AGE_NULL', CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) FROM person_records)
WHERE rows > 0
"""


def _spec_checks(spark: SparkSession, data_dir: str, name: str, version: int) -> list[Check]:
    spec = stored_spec(spark, data_dir, name, version)
    step = next(s for s in spec.dataflows[0].steps if s.type == "validate_fields")
    return checks_from_spec(step.params["validations"])


def unknown_rule_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of a stored rule list naming unknown rules, which never fail and resolve no field."""
    checks = _spec_checks(spark, data_dir, "person-unknown-rule", 2)
    return code_counts(_records(spark, data_dir), checks).select("code", "rows")


OFFICE_CODE_RULE_SQL = """
WITH v AS (
  SELECT batch_id, office, age,
         concat_ws(', ',
           CASE WHEN office IS NULL OR trim(office, ' ') = '' THEN 'ERR_OFFICE_EMPTY' END,
           CASE WHEN office IS NOT NULL
                 AND upper(trim(office, ' ')) NOT IN (SELECT office_code FROM offices)
                THEN 'ERR_OFFICE_UNKNOWN' END,
           CASE WHEN age IS NULL THEN 'ERR_AGE_NULL' END) AS codes
  FROM person_records)
SELECT * FROM v WHERE codes <> ''
"""


def office_code_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """A registered lookup rule, ``isOfficeCode``: office must be a known office code.

    The rule compares the trimmed, upper-cased office with ``offices.office_code``
    through a left join on the distinct codes; a null office passes it.
    """
    offices = table(spark, data_dir, "offices")
    ctx = RunContext(rules={
        "isOfficeCode": lookup_rule("isOfficeCode", offices, "office_code", "ERR_OFFICE_UNKNOWN", normalize=code_form),
    })
    checks = _spec_checks(spark, data_dir, "person-unknown-rule", 2)
    rejected = validate(_records(spark, data_dir), checks, ctx).rejected
    return rejected.select("batch_id", "office", "age", joined_codes(F.col(CODES_COLUMN)).alias("codes"))


UNIQUE_EMAIL_SQL = """
WITH judged AS (
  SELECT batch_id, name, email, concat_ws(', ',
    CASE WHEN office IS NULL OR trim(office, ' ') = '' THEN 'ERR_OFFICE_EMPTY' END,
    CASE WHEN age IS NULL THEN 'ERR_AGE_NULL' END,
    CASE WHEN name IS NULL THEN 'ERR_NAME_NULL' END,
    CASE WHEN email IS NOT NULL AND count(*) OVER (PARTITION BY batch_id, email) > 1 THEN 'ERR_EMAIL_REPEATED' END) AS codes
  FROM person_records)
SELECT * FROM judged WHERE codes <> ''
"""


def unique_email_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows of the standard checks and one more: an email may occur only once in its delivery batch."""
    rule = unique_rule("uniqueInBatch", ["batch_id"], "ERR_{FIELD}_REPEATED")
    checks = [*STANDARD_CHECKS, Check("email", rule.name)]
    rejected = validate(_records(spark, data_dir), checks, RunContext(rules={rule.name: rule})).rejected
    return rejected.select("batch_id", "name", "email", joined_codes(F.col(CODES_COLUMN)).alias("codes"))


def city_of_every_address(records: DataFrame) -> DataFrame:
    """Rejected rows of records with an array ``addresses``, of which every element needs a city; codes name its position."""
    checks = [Check("addresses[].city", "notEmpty"), Check("addresses[].city", "notNull")]
    return validate(records, checks).rejected.select("batch_id", "email", "office", "address", F.col(CODES_COLUMN).alias("codes"))


def accepted_with_office_of_the_day(records: DataFrame, periods: DataFrame) -> DataFrame:
    """Accepted records with their office's code, name and city as they were on the day of landing.

    ``periods`` holds office_code, office_name, office_city, valid_from and valid_to.
    """
    spec = parse_spec({"dataflows": [{
        "name": "office-of-the-day",
        "sources": [{"name": "records", "path": ""}, {"name": "periods", "path": ""}],
        "transformations": [
            {"name": "check", "type": "validate_fields", "params": {"input": "records", "validations": [{"field": c.field, "validations": [c.rule]} for c in STANDARD_CHECKS]}},
            {"name": "with_office", "type": "add_as_of", "params": {
                "input": "validation_ok", "periods": "periods", "key": "office", "periodKey": "office_code", "ignoreCase": True,
                "day": "landed_at", "from": "valid_from", "to": "valid_to", "add": ["office_code", "office_name", "office_city"]}},
        ],
    }]})
    found = build(records.sparkSession, spec.dataflows[0], RunContext(), {"records": records, "periods": periods}).datasets["with_office"]
    return found.select("batch_id", "landed_at", "name", "office", "office_code", "office_name", "office_city")


# --- added fields ---------------------------------------------------------------------

def _bound_run(spark: SparkSession, data_dir: str, name: str, version: int, ctx: RunContext) -> dict[str, DataFrame]:
    spec = stored_spec(spark, data_dir, name, version)
    return build(spark, spec.dataflows[0], ctx, {PERSON_SOURCE: _records(spark, data_dir)}).datasets


def fields_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored spec whose ``add_fields`` repeats a name in another case and replaces a column.

    ``dt`` and ``DT`` become one column spelled ``DT``; ``office`` is replaced in
    place by the unknown ``now_utc`` (null text).
    """
    return _bound_run(spark, data_dir, "add-fields-overrides", 1, RunContext())["ok_with_date"]


def stamped_record_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stamp every record with the run time and summarise: rows, distinct stamps (1), the stamp."""
    stamped = add_fields(_records(spark, data_dir), [{"name": "ingest_ts", "function": "current_timestamp"}])
    return stamped.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("ingest_ts").alias("ts_values"), F.max("ingest_ts").alias("ingest_ts")
    )


UNKNOWN_FUNCTION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS null_rows, 'STRING' AS data_type
FROM person_records
"""


def unknown_function_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """An unregistered field function gives a null STRING column on every row."""
    added = add_fields(_records(spark, data_dir), [{"name": "batch_tag", "function": "run_label"}])
    data_type = added.schema["batch_tag"].dataType.simpleString().upper()
    return added.agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("batch_tag").isNull(), 1).otherwise(0)).cast("bigint").alias("null_rows")
    ).withColumn("data_type", F.lit(data_type))


RUN_LABEL = "nightly-2026-04-01"

RUN_LABEL_SQL = f"""
SELECT batch_id, name, email, address, '{RUN_LABEL}' AS batch_tag
FROM person_records
WHERE NOT (office IS NULL OR trim(office, ' ') = '') AND age IS NOT NULL AND name IS NOT NULL
  AND NOT (address.city IS NULL OR trim(address.city, ' ') = '')
  AND NOT (email IS NULL OR trim(email, ' ') = '')
"""


def run_label_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """A registered field function, ``run_label``, inside a stored spec with nested-field rules."""
    ctx = RunContext(options={"run_label": RUN_LABEL}, functions={"run_label": lambda c: F.lit(c.options["run_label"])})
    ok = _bound_run(spark, data_dir, "person-nested-checks", 1, ctx)["ok_with_date"]
    return ok.select("batch_id", "name", "email", "address", "batch_tag")


DISTINCT_ACCEPTED_SQL = """
SELECT DISTINCT * FROM person_records
WHERE NOT (office IS NULL OR trim(office, ' ') = '') AND age IS NOT NULL AND name IS NOT NULL
"""


def _drop_duplicates_step(step, datasets, ctx):
    return {step.name: datasets[step.input].dropDuplicates()}


def deduplicated_accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    """A registered table-level step, ``drop_duplicates``, run by its type name from a stored spec."""
    datasets = _bound_run(spark, data_dir, "unresolved-steps", 1, RunContext(steps={"drop_duplicates": _drop_duplicates_step}))
    records = _records(spark, data_dir)
    return datasets["dedupe"].select(*records.columns)


# --- display --------------------------------------------------------------------------

def rejected_for_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows as all-text cells, ``""`` for every missing value."""
    rejected = validate(_records(spark, data_dir), STANDARD_CHECKS).rejected
    shown = rejected.select("name", "age", "office", "email", "tags", "score", "active", "landed_at",
                            joined_codes(F.col(CODES_COLUMN)).alias("error_text"))
    return display(shown)


EMAIL_SHAPE = r"^[^@ ]+@[^@ ]+\.[^@ ]+$"
"""An e-mail address: text without spaces around one '@', with a dot in the domain."""

REGISTERED_RULES_SQL = f"""
WITH c AS (
  SELECT
    count(*) FILTER (WHERE office IS NULL OR trim(office, ' ') = '') AS office_empty,
    count(*) FILTER (WHERE office IS NOT NULL AND upper(trim(office, ' ')) NOT IN (SELECT office_code FROM offices))
      AS office_unknown,
    count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_matches(email, '{EMAIL_SHAPE}')) AS email_format,
    count(*) FILTER (WHERE age IS NULL) AS age_null,
    count(*) FILTER (WHERE age IS NOT NULL AND (age < 0 OR age > 120)) AS age_range
  FROM person_records)
SELECT code, CAST(rows AS BIGINT) AS rows FROM (
  SELECT 'ERR_OFFICE_EMPTY' AS code, office_empty AS rows FROM c
  UNION ALL SELECT 'ERR_OFFICE_UNKNOWN', office_unknown FROM c
  UNION ALL SELECT 'ERR_EMAIL_FORMAT', email_format FROM c
  UNION ALL SELECT 'ERR_AGE_NULL', age_null FROM c
  UNION ALL SELECT 'ERR_AGE_RANGE', age_range FROM c)
WHERE rows > 0
"""


def registered_rule_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rule list that names isOfficeCode, isEmail and between0and120, with all three
    registered: rows carrying each code.

    isOfficeCode is a lookup against the office list; isEmail fails a non-null address that is
    not shaped like ``local@domain.tld``; between0and120 fails a known age outside 0 to 120.
    A null value passes all three, so only notEmpty and notNull report missing values.
    """
    ctx = RunContext(rules={
        "isOfficeCode": lookup_rule("isOfficeCode", table(spark, data_dir, "offices"), "office_code",
                                    "ERR_OFFICE_UNKNOWN", normalize=code_form),
        "isEmail": column_rule("isEmail", lambda c, _t: c.isNotNull() & ~c.rlike(EMAIL_SHAPE), "ERR_{FIELD}_FORMAT"),
        "between0and120": column_rule(
            "between0and120", lambda c, _t: c.isNotNull() & ((c < 0) | (c > 120)), "ERR_{FIELD}_RANGE"),
    })
    checks = _spec_checks(spark, data_dir, "person-unknown-rule", 2)
    return code_counts(_records(spark, data_dir), checks, ctx).select("code", "rows")

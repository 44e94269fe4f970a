"""Jobs that write datasets out and read them back: formats, save modes, paths and files.

Every job writes into a fresh folder under the session's shared checkpoint
folder and returns what it finds there, so the result proves what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowgate.context import RunContext
from flowgate.functions.text import code_form
from flowgate.jobs.common import PERSON_SOURCE, stored_spec, table
from flowgate.operators.validation import CODES_COLUMN, STANDARD_CHECKS, validate
from flowgate.plans.dataflow import build, run_dataflow
from flowgate.plans.spec import DataflowSpec, StepSpec, substitute
from flowgate.results import joined_codes, read_output
from flowgate.sinks.named_files import write_named_files
from flowgate.sinks.writers import SinkSpec, write_dataset
from flowgate.sources import fs
from flowgate.sources.readers import SourceSpec, read_source
from flowgate.workspace import new_run_dir


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "person_records")


def _rejected(spark: SparkSession, data_dir: str, ctx: RunContext | None = None) -> DataFrame:
    return validate(_records(spark, data_dir), STANDARD_CHECKS, ctx).rejected


def standard_flow(name: str, source: SourceSpec, fmt: str, ok_path: str, ko_path: str) -> DataflowSpec:
    """The standard person dataflow: validate, stamp the accepted rows, write both sides."""
    return DataflowSpec(
        name=name,
        sources=(source,),
        steps=(
            StepSpec("validate_fields", "validation", {
                "input": source.name,
                "validations": [{"field": "office", "validations": ["notEmpty"]},
                                {"field": "age", "validations": ["notNull"]},
                                {"field": "name", "validations": ["notNull"]}],
            }),
            StepSpec("add_fields", "ok_with_date", {
                "input": "validation_ok", "addFields": [{"name": "dt", "function": "current_timestamp"}]}),
        ),
        sinks=(
            SinkSpec("ok_with_date", "raw-ok", (ok_path,), fmt, "OVERWRITE"),
            SinkSpec("validation_ko", "raw-ko", (ko_path,), fmt, "OVERWRITE"),
        ),
    )


def outcome_rows(ok: DataFrame | None, ko: DataFrame | None, columns: list[str]) -> DataFrame:
    """Written accepted and rejected rows as ``outcome``, ``codes`` (text) and ``columns``."""
    parts = []
    if ok is not None:
        parts.append(ok.select(F.lit("OK").alias("outcome"), F.lit("").alias("codes"), *columns))
    if ko is not None:
        parts.append(ko.select(F.lit("KO").alias("outcome"), joined_codes(F.col(CODES_COLUMN)).alias("codes"), *columns))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def typed_batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the typed batches (Parquet in, Parquet out) and return what the two writes hold."""
    ok, ko = (spark.read.parquet(folder) for folder in write_typed_batches(spark, data_dir))
    return outcome_rows(ok, ko, ["batch_id", "name", "age", "office"]).select(
        "batch_id", "name", "age", "office", "outcome", "codes")


def write_typed_batches(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Run the standard dataflow over the typed batches; the folders of its accepted and its rejected rows."""
    out = new_run_dir(spark, "typed-batch")
    source = SourceSpec(PERSON_SOURCE, f"{data_dir.rstrip('/')}/person_records.parquet", "parquet")
    flow = standard_flow("person-typed", source, "parquet", f"{out}/events/person", f"{out}/discards/person")
    reports, built = run_dataflow(spark, flow, RunContext())
    failed = [r for r in reports if r.status != "written"]
    if failed:
        raise RuntimeError(f"typed batch ingest did not write: {failed}")
    return f"{out}/events/person/STANDARD_OK", f"{out}/discards/person/STANDARD_KO"


def json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected set as JSON Lines in parallel and read it back with the written schema."""
    out = new_run_dir(spark, "sink-json")
    rejected = _rejected(spark, data_dir)
    write_dataset(rejected, f"{out}/discards/STANDARD_KO", "json", "overwrite")
    return read_output(spark, f"{out}/discards/STANDARD_KO", rejected.schema)


FORMATS = ("PARQUET", "orc", "Json", "csv")


def format_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected set in each declared format and report which formats hold it."""
    out = new_run_dir(spark, "sink-format")
    rejected = _rejected(spark, data_dir).persist()
    rows = []
    try:
        for fmt in FORMATS:
            name = fmt.lower()
            target = f"{out}/{name}/STANDARD_KO"
            result = write_dataset(rejected, target, fmt, "overwrite")
            if result.status == "written":
                back = spark.read.format(name).load(target).count()
                rows.append((name, "written", back))
            else:
                rows.append((name, "refused", None))
    finally:
        rejected.unpersist()
    return spark.createDataFrame(rows, "format string, status string, rows bigint")


def multi_path_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stored spec whose sinks each write to two paths; count each copy read back."""
    out = new_run_dir(spark, "sink-multi-path")
    spec = substitute(stored_spec(spark, data_dir, "person-parquet-two-paths", 1), {"output": out, "landing": out})
    reports, _ = run_dataflow(spark, spec.dataflows[0], RunContext(), {PERSON_SOURCE: _records(spark, data_dir)})
    rows = []
    for r in reports:
        if r.status == "written":
            back = spark.read.parquet(r.target).count()
            rows.append((r.sink_name, r.path.replace(out, "${output}"), back))
    return spark.createDataFrame(rows, "sink_name string, path string, rows bigint")


SAVE_MODE_STEPS = ("OVERWRITE", "append", "Ignore", "errorifexists", "overwrite")


def save_mode_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected set five times to one destination under different save modes."""
    out = new_run_dir(spark, "sink-save-mode")
    target = f"{out}/modes/STANDARD_KO"
    rejected = _rejected(spark, data_dir)
    schema = rejected.schema
    rows = []
    for step, mode in enumerate(SAVE_MODE_STEPS, start=1):
        try:
            status = write_dataset(rejected, target, "json", mode).status
        except FileExistsError:
            status = "failed"
        after = read_output(spark, target, schema)
        rows.append((step, mode.lower(), status, after.count() if after is not None else 0))
    return spark.createDataFrame(rows, "step int, mode string, status string, rows_after bigint")


def single_file_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the rejected set, and an empty selection, each as exactly one named JSON file."""
    out = new_run_dir(spark, "sink-single-file")
    records = _records(spark, data_dir)
    cases = [
        ("rejected", _rejected(spark, data_dir), f"{out}/single/STANDARD_KO"),
        ("empty", records.where(F.col("batch_id") < 0), f"{out}/single/EMPTY"),
    ]
    rows = []
    for case, df, target in cases:
        result = write_dataset(df, target, "json", "overwrite", single_file=True)
        files = [f for f in fs.data_files(spark, f"{out}/single") if f.path.endswith(target.rsplit("/", 1)[-1] + ".json")]
        back = spark.read.schema(df.schema).json(result.target).count()
        rows.append((case, len(files), back))
    return spark.createDataFrame(rows, "case string, files bigint, rows bigint")


CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
"""CSV that keeps values exact: quotes doubled and no whitespace stripping.  Null is written as an
empty field and ``""`` as a quoted empty field."""

CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true", "mode": "FAILFAST"}
"""Reading such CSV back: only an unquoted empty field is null, so ``""`` stays an empty string."""


def rejected_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rejected rows as CSV with a header and codes as text, then read the export back."""
    out = new_run_dir(spark, "csv-export")
    target = f"{out}/exports/STANDARD_KO"
    rejected = _rejected(spark, data_dir).select(
        "batch_id", "name", "age", "office", "email", joined_codes(F.col(CODES_COLUMN)).alias("error_text"))
    write_dataset(rejected, target, "csv", "overwrite", CSV_OPTIONS)
    return spark.read.schema(rejected.schema).options(**CSV_READ_OPTIONS).csv(target)


def declared_format_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """A spec source read in its declared format (Parquet) rather than always as JSON."""
    return read_source(spark, SourceSpec(PERSON_SOURCE, f"{data_dir.rstrip('/')}/person_records.parquet", "PARQUET"))


CHAIN_NAMES = ("first_ok", "first_ko", "second_ok", "second_ko", "validation_ok", "validation_ko", "ok_with_date")


def chained_dataset_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a stored spec that validates twice and count every dataset it publishes."""
    spec = stored_spec(spark, data_dir, "chain-validate-twice", 1)
    records = _records(spark, data_dir).persist()
    try:
        datasets = build(spark, spec.dataflows[0], RunContext(), {PERSON_SOURCE: records}).datasets
        counts = None
        for name in CHAIN_NAMES:
            part = datasets[name].agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
            counts = part if counts is None else counts.unionByName(part)
        return spark.createDataFrame(counts.collect(), counts.schema)
    finally:
        records.unpersist()


def unresolved_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stored spec with an unknown step type and a sink on a never-published input."""
    out = new_run_dir(spark, "skip-unresolved")
    spec = substitute(stored_spec(spark, data_dir, "unresolved-steps", 2), {"output": out, "landing": out})
    reports, _ = run_dataflow(spark, spec.dataflows[0], RunContext(), {PERSON_SOURCE: _records(spark, data_dir)})
    rows = [(r.sink_name, r.status, r.rows) for r in reports]
    return spark.createDataFrame(rows, "sink_name string, status string, rows bigint")



def office_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted records as each office gets them: one file named after its code, read back with the file's name."""
    accepted = validate(_records(spark, data_dir), STANDARD_CHECKS).accepted
    codes = table(spark, data_dir, "offices").select("office_code")
    rows = accepted.join(codes, code_form(F.col("office")) == F.col("office_code"), "left").withColumn("office_code", F.coalesce("office_code", F.lit("UNKNOWN")))
    folder = f"{new_run_dir(spark, 'office-files')}/delivery"
    write_named_files(rows, "office_code", folder)
    found = read_output(spark, folder, accepted.schema)
    return found.select(F.col("_metadata.file_name").alias("file_name"), "batch_id", "name", "age", "office", "email")

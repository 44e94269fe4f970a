"""Jobs over the landing area rebuilt from the upload log (``uploads`` + ``upload_lines``).

The landing folder holds, for every file name, the content of its latest upload
unless that upload was deleted.  It is written once per session and table
folder (under the shared checkpoint folder) and then read by the jobs below
exactly as a dataflow source reads any landing folder.
"""

from __future__ import annotations

import os
import threading
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowgate.context import RunContext, SpecError
from flowgate.jobs.common import latest_specs, stored_spec, table
from flowgate.operators.validation import STANDARD_CHECKS, validate, with_outcome
from flowgate.plans.dataflow import Built, SinkReport, raise_failures, run_dataflow, unplanned
from flowgate.plans.spec import Spec, parse_spec, substitute
from flowgate.results import joined_codes, read_output
from flowgate.sinks.split import OUTCOME_COLUMN, split_rows, write_split
from flowgate.sources import fs
from flowgate.sources.inference import per_file_schemas, schema_rows, sql_type
from flowgate.sources.landing import classify_lines, land_files, present_files, read_pattern, relative_name
from flowgate.reports.quality import utc_wall_clock
from flowgate.sources.readers import CORRUPT_COLUMN, SourceSpec, corrupt_flag, file_inventory, read_lines, read_source
from flowgate.workspace import new_run_dir, shared_root

PERSON_PATTERN = "person/*"
RESULT_COLUMNS = ("name", "age", "office", "email", CORRUPT_COLUMN)
RESULT_TYPES = {"name": "string", "age": "bigint", "office": "string", "email": "string", CORRUPT_COLUMN: "string"}

_LANDED: dict[tuple[str, str], str] = {}
_LOCK = threading.Lock()


def landing_root(spark: SparkSession, data_dir: str) -> str:
    """The landing folder for the tables in ``data_dir``, written on first use in this session."""
    key = (shared_root(spark), os.path.abspath(data_dir))
    with _LOCK:
        root = _LANDED.get(key)
        if root is not None and fs.exists(spark, f"{root}/_LANDED"):
            return root
        root = new_run_dir(spark, "landing")
        land_files(spark, present_files(table(spark, data_dir, "uploads")), table(spark, data_dir, "upload_lines"), root)
        fs.write_bytes(spark, f"{root}/_LANDED", b"")
        _LANDED[key] = root
        return root


def person_source(spark: SparkSession, root: str) -> DataFrame:
    """``person/*`` read as JSON Lines with a schema inferred over all matched files."""
    return read_source(spark, SourceSpec("person_inputs", f"{root}/{PERSON_PATTERN}", "json"))


def _result_columns(df: DataFrame | None) -> list:
    cols = []
    for c in RESULT_COLUMNS:
        if df is not None and c in df.columns:
            cols.append(F.col(c).cast(RESULT_TYPES[c]).alias(c))
        else:
            cols.append(F.lit(None).cast(RESULT_TYPES[c]).alias(c))
    return cols


def outcomes_from_outputs(spark: SparkSession, ok: DataFrame | None, ko: DataFrame | None) -> DataFrame:
    """Accepted and rejected outputs as ``outcome, codes, name, age, office, email, _corrupt_record``."""
    parts = []
    if ok is not None:
        parts.append(ok.select(F.lit("OK").alias("outcome"), F.lit("").alias("codes"), *_result_columns(ok)))
    if ko is not None:
        parts.append(ko.select(F.lit("KO").alias("outcome"), joined_codes(F.col("arraycoderrorbyfield")).alias("codes"),
                               *_result_columns(ko)))
    if not parts:
        return spark.createDataFrame([], "outcome string, codes string, name string, age bigint, office string, "
                                         "email string, _corrupt_record string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


@dataclass
class StandardRun:
    root: str
    output: str
    reports: list[SinkReport]
    built: Built

    @property
    def ok_folder(self) -> str:
        return f"{self.output}/events/person/STANDARD_OK"

    @property
    def ko_folder(self) -> str:
        return f"{self.output}/discards/person/STANDARD_KO"

    def read_back(self, spark: SparkSession) -> tuple[DataFrame | None, DataFrame | None]:
        ok = read_output(spark, self.ok_folder, self.built.datasets["ok_with_date"].schema)
        ko = read_output(spark, self.ko_folder, self.built.datasets["validation_ko"].schema)
        return ok, ko


def standard_run(
    spark: SparkSession, data_dir: str, root: str | None = None, output: str | None = None, spec: Spec | None = None,
    raise_on_failure: bool = True,
) -> StandardRun:
    """Run the stored standard person spec over the landing folder into a fresh output folder.

    A failed write ends the run with an error, so that no caller takes one side for the whole result.
    """
    root = root or landing_root(spark, data_dir)
    output = output or new_run_dir(spark, "person-run")
    spec = substitute(spec or stored_spec(spark, data_dir, "person-standard", 1), {"landing": root, "output": output})
    reports, built = run_dataflow(spark, spec.dataflows[0], RunContext())
    if raise_on_failure:
        raise_failures(reports)
    return StandardRun(root, output, reports, built)


def person_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard dataflow over the landing folder; every row read, as written to either output."""
    run = standard_run(spark, data_dir)
    return outcomes_from_outputs(spark, *run.read_back(spark))


def single_pass_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard checks over the landing folder, both sides written in one pass; every row read back with its outcome."""
    source = person_source(spark, landing_root(spark, data_dir))
    out = new_run_dir(spark, "single-pass")
    write_split(source, STANDARD_CHECKS, out)
    schema = split_rows(source, STANDARD_CHECKS).drop(OUTCOME_COLUMN).schema
    return outcomes_from_outputs(spark, *(read_output(spark, f"{out}/{OUTCOME_COLUMN}={side}", schema) for side in ("OK", "KO")))


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one standard run wrote: one row per sink and path, counted during the write."""
    run = standard_run(spark, data_dir, raise_on_failure=False)
    rows = [
        (r.dataflow, r.sink_name, r.stem, r.path.replace(run.output, "${output}") if r.path else None, r.status, r.rows)
        for r in run.reports
    ]
    return spark.createDataFrame(rows, "dataflow string, sink_name string, stem string, path string, status string, "
                                       "rows bigint")


def output_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a finished standard run against its input, its audit and its outputs read back."""
    run = standard_run(spark, data_dir)
    audit = {r.stem: r.rows for r in run.reports}
    ok, ko = run.read_back(spark)
    input_rows = run.built.sources["person_inputs"].count()
    read_ok = ok.count() if ok is not None else 0
    read_ko = ko.count() if ko is not None else 0
    again = validate(ok, STANDARD_CHECKS).rejected.count() if ok is not None else 0
    accepted, rejected = audit.get("STANDARD_OK"), audit.get("STANDARD_KO")
    balanced = (
        accepted is not None and rejected is not None
        and input_rows == accepted + rejected and read_ok == accepted and read_ko == rejected
    )
    return spark.createDataFrame(
        [(input_rows, accepted, rejected, read_ok, read_ko, again, balanced)],
        "input_rows bigint, accepted_rows bigint, rejected_rows bigint, read_ok bigint, read_ko bigint, "
        "rejected_again bigint, balanced boolean",
    )


def results_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """A standard run's outputs read back: side, the person fields and the error text."""
    run = standard_run(spark, data_dir)
    ok, ko = run.read_back(spark)
    out = outcomes_from_outputs(spark, ok, ko)
    return out.select(F.col("outcome").alias("side"), "name", "age", "office", "email", F.col("codes").alias("error_text"))


def _with_file(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    return df.withColumn("file_name", relative_name(spark, F.col("_metadata.file_path"), root))


def rejection_rate_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed person file: rows read, rejected rows and unreadable (corrupt) rows."""
    root = landing_root(spark, data_dir)
    read = person_source(spark, root)
    source = _with_file(spark, read.withColumn("_corrupt", corrupt_flag(read)), root)
    judged = with_outcome(source, STANDARD_CHECKS)
    corrupt = F.col("_corrupt")
    return judged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("outcome") == "KO", 1).otherwise(0)).cast("bigint").alias("rejected"),
        F.sum(F.when(corrupt, 1).otherwise(0)).cast("bigint").alias("corrupt"),
    )


def scan_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person landing files as JSON Lines, schema inferred over all of them."""
    return person_source(spark, landing_root(spark, data_dir))


def glob_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present landed files that the pattern ``person/*`` reads."""
    present = present_files(table(spark, data_dir, "uploads"))
    return present.where(read_pattern(F.col("file_name"), PERSON_PATTERN)).select("file_name")


def corrupt_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of ``person/*`` that carry their unparsable line in ``_corrupt_record``."""
    source = person_source(spark, landing_root(spark, data_dir))
    if CORRUPT_COLUMN not in source.columns:
        return spark.createDataFrame([], f"{CORRUPT_COLUMN} string")
    return source.where(corrupt_flag(source)).select(CORRUPT_COLUMN)


def multi_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored spec with two sources, each read with its own inferred schema."""
    root = landing_root(spark, data_dir)
    spec = substitute(stored_spec(spark, data_dir, "two-sources", 1), {"landing": root, "output": root})
    result = None
    for src in spec.dataflows[0].sources:
        df = read_source(spark, src)
        corrupt = corrupt_flag(df)
        columns = F.array(*[F.lit(c) for c in sorted(df.columns)])
        part = df.agg(
            F.count(F.lit(1)).alias("rows"), F.sum(F.when(corrupt, 1).otherwise(0)).cast("bigint").alias("corrupt_rows")
        ).select(F.lit(src.name).alias("source"), "rows", F.coalesce("corrupt_rows", F.lit(0)).alias("corrupt_rows"),
                 columns.alias("columns"))
        result = part if result is None else result.unionByName(part)
    return result


def source_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file feeding ``person/*``: rows it gives and its stored size."""
    root = landing_root(spark, data_dir)
    inv = file_inventory(person_source(spark, root))
    return inv.select(relative_name(spark, F.col("file_path"), root).alias("file_name"), "rows", "size_bytes")


def inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column path of the schema inferred over all ``person/*`` files, nested fields included."""
    schema = person_source(spark, landing_root(spark, data_dir)).schema
    return spark.createDataFrame(schema_rows(schema), "column_path string, data_type string")


def corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """File and line number of every malformed line among the present ``person/*`` files."""
    present = present_files(table(spark, data_dir, "uploads")).where(read_pattern(F.col("file_name"), PERSON_PATTERN))
    lines = table(spark, data_dir, "upload_lines")
    judged = lines.join(present.select("upload_id", "file_name"), "upload_id").withColumn("kind", classify_lines(F.col("text")))
    return judged.where(F.col("kind.corrupt")).select("file_name", "line_no", "text")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose own inferred top-level column types differ from the whole source's.

    Every file's own schema comes from one distributed inference over records
    wrapped per file (see :mod:`flowgate.sources.inference`), not one job per file.
    """
    root = landing_root(spark, data_dir)
    source_types = {f.name: sql_type(f.dataType) for f in person_source(spark, root).schema.fields}
    lines = read_lines(spark, f"{root}/{PERSON_PATTERN}").select(
        relative_name(spark, F.col("_metadata.file_path"), root).alias("file"), F.col("value").alias("text"))
    own = per_file_schemas(spark, lines, new_run_dir(spark, "schema-drift"))
    rows = [
        (name, f.name, sql_type(f.dataType), source_types.get(f.name))
        for name, schema in sorted(own.items())
        for f in schema.fields
        if sql_type(f.dataType) != source_types.get(f.name)
    ]
    return spark.createDataFrame(rows, "file_name string, column string, file_type string, source_type string")


def _column_paths(schema: StructType, prefix: str = "") -> set[str]:
    paths = set()
    for f in schema.fields:
        path = f"{prefix}{f.name}"
        paths.add(path)
        if isinstance(f.dataType, StructType):
            paths |= _column_paths(f.dataType, path + ".")
    return paths


def schema_changes_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day (UTC day of each present file's upload), the column paths, nested members
    included, that appear or disappear compared with the previous landing day.

    Each day's schema is what its files' records infer together, from one distributed
    inference grouped by day.  The first day reports every path as appeared.  The
    reader's ``_corrupt_record`` marker is not a column of the data and is not reported.
    """
    root = landing_root(spark, data_dir)
    present = present_files(table(spark, data_dir, "uploads")).where(
        read_pattern(F.col("file_name"), PERSON_PATTERN)).select(
        "file_name", F.to_date(utc_wall_clock(F.col("uploaded_at"))).cast("string").alias("day"))
    lines = read_lines(spark, f"{root}/{PERSON_PATTERN}").select(
        relative_name(spark, F.col("_metadata.file_path"), root).alias("file_name"), F.col("value").alias("text"))
    by_day = lines.join(present, "file_name").select(F.col("day").alias("file"), "text")
    schemas = per_file_schemas(spark, by_day, new_run_dir(spark, "schema-by-day"))
    rows = []
    previous: set[str] = set()
    for day in sorted(schemas):
        paths = _column_paths(schemas[day])
        rows += [(day, p, "appeared") for p in sorted(paths - previous)]
        rows += [(day, p, "disappeared") for p in sorted(previous - paths)]
        previous = paths
    return spark.createDataFrame(rows, "day string, column_path string, change string").select(
        F.col("day").cast("date").alias("day"), "column_path", "change")


def _with_landing_schemas(spark: SparkSession, flow, root: str, inferred: dict) -> object:
    """Give landing-folder sources the schema inferred once for this job.

    The landing folder does not change while the stored specs run, so each
    source pattern is inferred once rather than once per spec.
    """
    sources = []
    for src in flow.sources:
        if src.schema is None and src.path.startswith(root):
            key = (src.path, (src.format or "json").lower())
            if key not in inferred:
                try:
                    inferred[key] = read_source(spark, src).schema
                except SpecError:
                    sources.append(src)
                    continue
            src = replace(src, schema=inferred[key])
        sources.append(src)
    return replace(flow, sources=tuple(sources))


def run_all_specs(spark: SparkSession, data_dir: str, parallel_specs: int = 4) -> DataFrame:
    """Run the latest version of every stored spec against the landing folder; one row per sink write.

    Specs are independent (each writes into its own fresh output folder and the landing
    folder is only read), so several run at once; the dataflows of one spec run in order.
    """
    root = landing_root(spark, data_dir)
    specs = latest_specs(table(spark, data_dir, "dataflow_specs")).select("spec_name", "spec_json").collect()
    inferred: dict[tuple[str, str], StructType] = {}
    lock = threading.Lock()

    def run_one(row) -> list[tuple]:
        out = new_run_dir(spark, "spec-run")
        spec = substitute(parse_spec(row["spec_json"]), {"landing": root, "output": out})
        rows = []
        for flow in spec.dataflows:
            with lock:
                flow = _with_landing_schemas(spark, flow, root, inferred)
            try:
                reports, _ = run_dataflow(spark, flow, RunContext())
            except (SpecError, AnalysisException) as exc:  # the other dataflows still run
                reports = unplanned(flow, exc)
            for r in reports:
                path = r.path.replace(out, "${output}") if r.path else None
                rows.append((row["spec_name"], r.dataflow, r.sink_name, path, r.status, r.rows))
        return rows

    with ThreadPoolExecutor(max_workers=parallel_specs) as pool:
        results = list(pool.map(run_one, sorted(specs, key=lambda r: r["spec_name"])))
    return spark.createDataFrame(
        [row for rows in results for row in rows],
        "spec_name string, dataflow string, sink_name string, path string, status string, rows bigint")


def second_stage_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """A two-dataflow spec: the second reads only the first one's written output."""
    root = landing_root(spark, data_dir)
    out = new_run_dir(spark, "two-dataflows")
    spec = substitute(stored_spec(spark, data_dir, "two-dataflows", 2), {"landing": root, "output": out})
    built = None
    for flow in spec.dataflows:
        reports, built = run_dataflow(spark, flow, RunContext())
        raise_failures(reports)
    ko = read_output(spark, f"{out}/stage2/STANDARD_KO", built.datasets["validation_ko"].schema)
    if ko is None:
        return spark.createDataFrame([], "name string, age bigint, office string, email string, codes string")
    cols = _result_columns(ko)[:4]
    return ko.select(*cols, joined_codes(F.col("arraycoderrorbyfield")).alias("codes"))


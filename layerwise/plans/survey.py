"""The student-habit survey: raw rows → silver layer → star, as jobs over a table folder.

Raw row order is ingested_at, source_file, response_id, then submitted_at text (nulls last); a
hash of the whole row breaks the remaining ties so the order is total and every numbering is
repeatable. That order is frozen into ``_row_order`` before cleaning changes any value.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.operators import cleaning, profiling, quality, star
from layerwise.operators.cleaning import ORDER_COL, SilverResult
from layerwise.operators import ordering
from layerwise.operators.anonymity import suppress_small_groups
from layerwise.operators.drift import period_drift
from layerwise.operators.labels import label_spellings, with_labels
from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.functions.numbers import safe_ratio, rounded_mean
from layerwise.plans.gold import (
    ACADEMIC_ATTRIBUTES, FACT, FACT_MEASURES, LIFESTYLE_ATTRIBUTES, STUDENT_ATTRIBUTES,
    key_checks, orphan_facts,
)
from layerwise.plans.storage import job_dir
from layerwise.sources.tables import (
    append_run, commit_version, discard_version, read_table, spread, stage_version,
    write_versioned,
)

log = logging.getLogger("layerwise.survey")

SURVEY = "survey_responses"
RULES = "expectation_rules"
RAW_SUITE = "survey_raw_suite"
SILVER_SUITE = "survey_silver_suite"
FILL_VALUE = "unknown"
DATE_SAMPLE = 20

# Integer attributes of the dimensions, rounded half up and typed int in gold.
INT_ATTRIBUTES = ["relationship_status", "hostel_student", "parental_education_level",
                  "online_courses_completed", "peer_study_group", "backlogs"]

# Chart settings: 40 histogram bins of gpa, a 3000-row sample drawn with seed 42, the two
# scatter series and their colours per performance level, and the ten correlation features.
HISTOGRAM_BINS = 40
SAMPLE_SIZE = 3000
SAMPLE_SEED = 42
SCATTER_X = ["study_hours", "stress"]
LEVEL_COLORS = {"Low": "#C44E52", "Medium": "#DD8452", "High": "#55A868"}
OTHER_COLOR = "gray"
CORRELATION_FEATURES = ["gpa", "study_hours", "attendance", "stress", "sleep_hours",
                        "motivation", "procrastination_score", "final_score",
                        "social_media_hours", "screen_time"]


def survey_order(df: DataFrame) -> Column:
    """The raw row order as one sortable struct, with a whole-row hash as last tie-breaker."""
    return cleaning.order_key(F.col("ingested_at"), F.col("source_file"), F.col("response_id"),
                              (F.col("submitted_at"), True), F.xxhash64(*df.columns))


def with_order(raw: DataFrame) -> DataFrame:
    return raw.withColumn(ORDER_COL, survey_order(raw))


def read_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return spread(read_table(spark, base_dir, SURVEY))


def silver_of(raw: DataFrame, columns: list[str] | None = None,
              fill_numbers: bool = True) -> SilverResult:
    """Clean raw survey rows (see :func:`layerwise.operators.cleaning.clean_rows`).

    Copies share their order key, so it is added after they are gone: the deduplication is then
    a hash aggregate, with no sort of whole rows.
    """
    rows = with_order(cleaning.drop_duplicate_rows(raw, None))
    return cleaning.clean_rows(rows, ORDER_COL, FILL_VALUE, DATE_SAMPLE, distinct=True,
                               columns=columns, fill_numbers=fill_numbers)


def survey_silver(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                  fill_numbers: bool = True) -> SilverResult:
    """The silver layer, or only some ``columns`` of it."""
    return silver_of(read_survey(spark, base_dir), columns, fill_numbers)


def silver_rows(spark: SparkSession, base_dir: str, columns: list[str] | None = None,
                fill_numbers: bool = True) -> DataFrame:
    """The silver rows without the order column."""
    return survey_silver(spark, base_dir, columns, fill_numbers).rows.drop(ORDER_COL)


def numbered(silver: DataFrame) -> DataFrame:
    """Silver rows numbered 1..N in row order as ``student_id``."""
    return ordering.number_rows(silver, [F.col(ORDER_COL)], "student_id")


# --- gold modelling ----------------------------------------------------------------------------

STAR_COLUMNS = [*STUDENT_ATTRIBUTES, *LIFESTYLE_ATTRIBUTES, *ACADEMIC_ATTRIBUTES, *FACT_MEASURES]


def performance_dimension(silver: DataFrame) -> DataFrame:
    return star.lookup_dimension(silver, "performance_level", "performance_id", ORDER_COL)


def student_dimension(keyed: DataFrame, attributes: list[str] = STUDENT_ATTRIBUTES) -> DataFrame:
    return star.split_dimension(keyed, "student_id", "student_id", attributes, INT_ATTRIBUTES)


def model_star(silver: DataFrame, columns: list[str] = STAR_COLUMNS) -> dict[str, DataFrame]:
    """The five star tables from keyed silver rows; the keys of the three row dimensions and the
    fact are all the silver row number.

    ``columns`` names the attributes and measures that the caller needs (all by default); the
    tables always have their keys and the performance level, but no other columns.
    """
    def needed(names: list[str]) -> list[str]:
        return [c for c in names if c in columns]

    # Numbering moves every row, so the columns that nobody needs stay behind.
    keyed = numbered(silver.select(ORDER_COL, "performance_level", *needed(STAR_COLUMNS)))
    # Row numbers follow the row order, and their minimum needs no sort.
    perf = star.lookup_dimension(keyed, "performance_level", "performance_id", "student_id")
    resolved = star.resolve_key(keyed, perf, "performance_level", "performance_id")
    fact = resolved.select(*[F.col("student_id").cast("long").alias(k)
                             for k in ("fact_id", "student_id", "lifestyle_id", "academic_id")],
                           F.col("performance_id").cast("long"), *needed(FACT_MEASURES))
    ints = INT_ATTRIBUTES
    return {
        "dim_performance": perf.select("performance_id", "performance_level"),
        "dim_student": student_dimension(keyed, needed(STUDENT_ATTRIBUTES)),
        "dim_lifestyle": star.split_dimension(keyed, "student_id", "lifestyle_id",
                                              needed(LIFESTYLE_ATTRIBUTES), ints),
        "dim_academic": star.split_dimension(keyed, "student_id", "academic_id",
                                             needed(ACADEMIC_ATTRIBUTES), ints),
        FACT: fact,
    }


# --- cleaning steps, each as its own job ---------------------------------------------------------

def column_type_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw column as numeric, text or other."""
    return cleaning.kinds(read_survey(spark, base_dir))


def drop_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows without exact repeats; logs how many rows went."""
    raw = read_survey(spark, base_dir)
    report = cleaning.duplicate_report(raw, None).first()
    log.info("duplicate rows removed: %s of %s", report["removed"], report["input_rows"])
    return cleaning.drop_duplicate_rows(raw, None)


def deduplicated(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows without exact repeats, checkpointed: the jobs built on them make several
    passes, and the shuffle behind the deduplication should run once."""
    return cleaning.drop_duplicate_rows(read_survey(spark, base_dir), None).checkpoint(eager=True)


def impute_numeric_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median and cells to fill for each numeric column of the deduplicated rows."""
    return cleaning.median_table(deduplicated(spark, base_dir), None, None)


def fill_missing_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL cells per text column of the deduplicated rows, each filled with 'unknown'."""
    rows = deduplicated(spark, base_dir)
    return cleaning.null_text_counts(rows, cleaning.text_columns(rows, None))


def detect_date_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which text columns hold dates, judged by their first 20 values after filling."""
    rows = with_order(cleaning.drop_duplicate_rows(read_survey(spark, base_dir), None))
    text = cleaning.text_columns(rows)
    filled = cleaning.fill_text(rows, text, FILL_VALUE)
    return cleaning.date_column_flags(filled, text, ORDER_COL, DATE_SAMPLE)


def parse_detected_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct submission time text with the local date-time it denotes."""
    texts = read_survey(spark, base_dir).select(F.col("submitted_at").alias("submitted_text")) \
        .where(F.col("submitted_text").isNotNull()).distinct()
    return texts.select("submitted_text", parse_local_timestamp("submitted_text").alias("submitted_at"))


def number_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Silver rows numbered 1..N in row order: the surrogate student key."""
    named = ["response_id", "source_file", "submitted_at"]
    keyed = numbered(survey_silver(spark, base_dir, named).rows)
    return keyed.select(F.col("student_id").cast("long"), "response_id", "source_file",
                        "submitted_at")


def performance_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct performance levels numbered by first appearance."""
    return performance_dimension(survey_silver(spark, base_dir, ["performance_level"]).rows)


def build_student_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Background attributes of each silver row with its key, not deduplicated."""
    return student_dimension(numbered(survey_silver(spark, base_dir, STUDENT_ATTRIBUTES).rows))


def resolve_performance_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each silver row's key and the key of its performance level."""
    return model_star(survey_silver(spark, base_dir).rows, columns=[])[FACT].select(
        "student_id", "performance_id")


def build_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One fact row per silver row: serial key, four dimension keys and six measures."""
    return model_star(survey_silver(spark, base_dir).rows, columns=FACT_MEASURES)[FACT]


# --- profiles and chart data -------------------------------------------------------------------

def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.schema_profile(silver_rows(spark, base_dir, fill_numbers=False))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_counts(silver_rows(spark, base_dir))


def numeric_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.numeric_summary(silver_rows(spark, base_dir))


def silver_profile_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type, missing values and numeric statistics of every silver column; logs the row count,
    the column count, the columns with missing values and the total of missing cells. The
    profile has one row per column, so it is collected once for the report."""
    silver = silver_rows(spark, base_dir)
    profile = profiling.column_profile(silver).select(
        "column_name", "position", "data_type", "null_count", "mean", "stddev", "min", "max")
    rows = profile.orderBy("position").collect()
    with_nulls = {r["column_name"]: r["null_count"] for r in rows if r["null_count"]}
    log.info("silver profile: %s rows, %s columns, missing cells %s in %s",
             silver.count(), len(rows), sum(with_nulls.values()), with_nulls)
    return spark.createDataFrame(rows, profile.schema)


def gpa_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.histogram(silver_rows(spark, base_dir, ["gpa"]), "gpa", HISTOGRAM_BINS)


def performance_level_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.value_counts(silver_rows(spark, base_dir, ["performance_level"]),
                                  "performance_level")


SAMPLE_COLUMNS = ["response_id", "performance_level", "study_hours", "stress", "gpa"]


def sample_of(silver: DataFrame) -> DataFrame:
    picked = profiling.sample_rows(silver, SAMPLE_SIZE, SAMPLE_SEED, [ORDER_COL])
    return picked.select(*SAMPLE_COLUMNS)


def sample_students(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_of(survey_silver(spark, base_dir, SAMPLE_COLUMNS).rows)


def scatter_of(sample: DataFrame) -> DataFrame:
    return profiling.stack_series(sample, SCATTER_X, "gpa", "performance_level", LEVEL_COLORS,
                                  OTHER_COLOR)


def scatter_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return scatter_of(sample_students(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.correlation_matrix(silver_rows(spark, base_dir, CORRELATION_FEATURES),
                                        CORRELATION_FEATURES)


def chart_frames(silver_with_order: DataFrame) -> DataFrame:
    """The five charts' data in one long frame: (chart, series, label, x, y, value)."""
    silver = silver_with_order.drop(ORDER_COL)
    hist = profiling.histogram(silver, "gpa", HISTOGRAM_BINS).select(
        F.lit("gpa_histogram").alias("chart"), F.lit("gpa").alias("series"),
        F.col("bin").cast("string").alias("label"), F.col("bin_start").alias("x"),
        F.col("bin_end").alias("y"), F.col("count").cast("double").alias("value"))
    levels = profiling.value_counts(silver, "performance_level").select(
        F.lit("performance_level_counts").alias("chart"), F.lit("performance_level").alias("series"),
        F.col("performance_level").alias("label"), F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"), F.col("count").cast("double").alias("value"))
    points = scatter_of(sample_of(silver_with_order)).select(
        F.concat(F.lit("scatter_"), F.col("x_name")).alias("chart"), F.col("series"),
        F.col("color").alias("label"), "x", "y", F.lit(None).cast("double").alias("value"))
    corr = profiling.correlation_matrix(silver, CORRELATION_FEATURES).select(
        F.lit("correlation_matrix").alias("chart"), F.col("col_a").alias("series"),
        F.col("col_b").alias("label"), F.lit(None).cast("double").alias("x"),
        F.lit(None).cast("double").alias("y"), F.col("r").alias("value"))
    return hist.unionByName(levels).unionByName(points).unionByName(corr)


def chart_data_bundle(spark: SparkSession, base_dir: str) -> DataFrame:
    charted = [*SAMPLE_COLUMNS, *CORRELATION_FEATURES]
    return chart_frames(survey_silver(spark, base_dir, charted).rows)


def campus_mix(silver: DataFrame) -> DataFrame:
    """Students, mean GPA and level share per (campus, level). Aggregated per task first, so the
    very large campus costs one partial row per task."""
    grouped = silver.groupBy("campus_code", "performance_level").agg(
        F.count(F.lit(1)).cast("long").alias("students"), rounded_mean(F.col("gpa"), 2).alias("avg_gpa"))
    campus_rows = F.sum("students").over(Window.partitionBy("campus_code"))
    return grouped.withColumn("share", safe_ratio(F.col("students"), campus_rows, 4))


def campus_performance_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    return campus_mix(silver_rows(spark, base_dir, ["campus_code", "performance_level", "gpa"]))


LABELS = ["campus_code", "performance_level"]


def unify_label_spelling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every spelling of the campus codes and performance levels with the one label used for it.

    The survey rows are written with both columns corrected."""
    raw = read_survey(spark, base_dir)
    spellings = label_spellings(raw, LABELS).checkpoint(eager=True)
    write_versioned(spark, job_dir(spark, "unify_label_spelling", base_dir),
                    {SURVEY: with_labels(raw, spellings, LABELS)})
    return spellings


# What outside research may not see, and the background columns that could single a student out.
UNPUBLISHED = ["response_id", "submitted_at", "notes", "family_income", "source_file", "ingested_at"]
BACKGROUND = ["parental_education_level", "relationship_status", "hostel_student"]


def anonymous(raw: DataFrame, k: int = 5) -> DataFrame:
    """Survey rows for publication: each published campus and background stands for ``k`` students."""
    spellings = label_spellings(raw, LABELS).checkpoint(eager=True)
    rows = with_labels(cleaning.drop_duplicate_rows(raw, None), spellings, LABELS)
    return suppress_small_groups(rows.checkpoint(eager=True), "campus_code", BACKGROUND, "response_id",
                                 k).drop(*UNPUBLISHED)


def publish_anonymous_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the survey for outside research, replacing the earlier publication."""
    version = write_versioned(spark, job_dir(spark, "publish_anonymous_survey", base_dir),
                              {"survey": anonymous(read_survey(spark, base_dir))})
    return spark.read.parquet(f"{version}/survey")


def monthly_answer_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each month's answers have moved from the first month's, per numeric column."""
    raw = read_survey(spark, base_dir)
    month = F.trunc(parse_local_timestamp("submitted_at"), "month")
    timed = raw.withColumn("month", month).where("month IS NOT NULL")
    return period_drift(timed, cleaning.numeric_columns(raw), "month")


# --- validation ----------------------------------------------------------------------------------

def raw_results(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = quality.load_rules(read_table(spark, base_dir, RULES), RAW_SUITE)
    return quality.evaluate(read_survey(spark, base_dir), rules)


def _of_type(results: DataFrame, rule_type: str) -> DataFrame:
    return results.where(F.col("rule_type") == rule_type)


def validate_raw_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluate the raw suite, store the verdicts under a new run id and log the summary; a
    failing rule stops neither the other rules nor the caller. The verdicts, one row per rule,
    are collected so that the suite runs once."""
    results = spark.createDataFrame(raw_results(spark, base_dir).collect(), quality.RESULT_SCHEMA)
    store_results(spark, results, job_dir(spark, "validate_raw_survey", base_dir), new_run_id())
    summary = quality.summarize(results).first()
    if summary is not None:
        log.info("raw suite: %s of %s rules passed, success=%s", summary["passed"],
                 summary["total"], summary["success"])
    return results.select("rule_no", "rule_type", "column_name", "success", "element_count",
                          "unexpected_count", "unexpected_percent")


def new_run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def check_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_type(raw_results(spark, base_dir), "row_count_between").select(
        "rule_no", F.col("observed_value").alias("row_count"), "success")


def check_required_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_type(raw_results(spark, base_dir), "column_exists").select(
        "rule_no", "column_name", "success")


def check_not_null(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_type(raw_results(spark, base_dir), "not_null").select(
        "rule_no", "column_name", "element_count", F.col("unexpected_count").alias("null_count"),
        "success")


def check_value_ranges(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_type(raw_results(spark, base_dir), "values_between").select(
        "rule_no", "column_name", "min_value", "max_value", "nonnull_count", "unexpected_count",
        "unexpected_percent", "success")


def check_column_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return _of_type(raw_results(spark, base_dir), "column_count_between").select(
        "rule_no", F.col("observed_value").cast("int").alias("column_count"), "success")


def silver_results(spark: SparkSession, base_dir: str) -> DataFrame:
    rules = quality.load_rules(read_table(spark, base_dir, RULES), SILVER_SUITE)
    return quality.evaluate(silver_rows(spark, base_dir), rules)


def run_silver_suite(spark: SparkSession, base_dir: str) -> DataFrame:
    return silver_results(spark, base_dir).select(
        "rule_no", "rule_type", "column_name", "severity", "success", "element_count",
        "unexpected_count", "unexpected_percent")


def suite_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    both = raw_results(spark, base_dir).unionByName(silver_results(spark, base_dir))
    return quality.summarize(both)


def raw_row_rules(spark: SparkSession, base_dir: str) -> list[quality.Rule]:
    rules = quality.load_rules(read_table(spark, base_dir, RULES), RAW_SUITE)
    return [r for r in rules if r.rule_type in quality.ROW_RULES]


def quarantine_failing_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows breaking a row rule of the raw suite, with the rules they break.

    They are written to a quarantine table and the other rows, unchanged, to the table
    ``passing`` of the same version."""
    raw = read_survey(spark, base_dir)
    passing, failing = quality.split_failing(raw, raw_row_rules(spark, base_dir))
    version = write_versioned(spark, job_dir(spark, "quarantine_failing_rows", base_dir),
                              {"quarantine": failing, "passing": passing})
    return spark.read.parquet(f"{version}/quarantine").select(
        "response_id", "source_file", "submitted_at", "failed_rules")


def campus_quality_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = read_survey(spark, base_dir)
    return quality.failure_rates(raw, raw_row_rules(spark, base_dir), ["campus_code"]).select(
        "campus_code", "rows", "failing_rows", "fail_rate")


def submission_delay_micros(df: DataFrame) -> Column:
    """ingested_at minus the parsed submission time, in microseconds (NULL without a time)."""
    return F.timestamp_diff("MICROSECOND", parse_local_timestamp("submitted_at"),
                            F.col("ingested_at"))


LATE_AFTER_MICROS = 72 * 3_600_000_000  # more than three days after submission
MICROS_PER_HOUR = 3_600_000_000


def late_submission_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw campus: rows, rows with a submission time, rows over 72 hours late, worst delay."""
    raw = read_survey(spark, base_dir)
    with_delay = raw.select("campus_code", submission_delay_micros(raw).alias("_delay"))
    return with_delay.groupBy("campus_code").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count("_delay").cast("long").alias("timed_rows"),
        F.count_if(F.col("_delay") > LATE_AFTER_MICROS).cast("long").alias("late_rows"),
        F.max("_delay").alias("_max")).select(
        "campus_code", "rows", "timed_rows", "late_rows",
        safe_ratio(F.col("_max"), F.lit(MICROS_PER_HOUR), 2).alias("max_delay_hours"))


# --- jobs that write tables ------------------------------------------------------------------

def write_silver(spark: SparkSession, raw: DataFrame, target: str) -> tuple[DataFrame, dict]:
    """Clean ``raw`` and write silver Parquet as a new version of ``target``.

    Returns the written rows (order column kept for keying) and the report: duplicates removed
    and missing cells left after filling.
    """
    result = silver_of(raw)
    version = write_versioned(spark, target, {"silver": result.rows})
    written = spark.read.parquet(f"{version}/silver")
    input_rows = raw.count()
    kept = written.count()
    # After filling, only parsed date columns (unparseable text) and numeric columns without
    # any value (no median) can still hold missing cells, so only those are counted.
    open_cols = result.date_columns + [c for c, m in result.medians.items() if m is None]
    left = 0
    if open_cols:
        left = profiling.null_counts(written.select(*open_cols)).agg(
            F.sum("null_count")).first()[0] or 0
    report = {"duplicates_removed": input_rows - kept, "nulls_left": int(left),
              "date_columns": result.date_columns}
    log.info("silver written: %s rows, %s", kept, report)
    return written, report


def build_silver_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean the raw survey table into silver Parquet, replacing the earlier output."""
    written, _ = write_silver(spark, read_survey(spark, base_dir),
                              job_dir(spark, "build_silver_survey", base_dir))
    return written.drop(ORDER_COL)


def run_figures(spark: SparkSession, raw: DataFrame, silver: str, target: str) -> DataFrame:
    """Write silver to ``silver`` and append the run's figures to the table ``target``.

    Returns the added rows (run_id, figure, value). Figures are written after silver, so a run that
    stops before has none."""
    written, report = write_silver(spark, raw, silver)
    rows = written.drop(ORDER_COL)
    missing = {r["column_name"]: r["filled"]
               for r in cleaning.missing_counts(rows, rows.columns).collect()}
    kept, dates = written.count(), report["date_columns"]
    figures = {
        "raw_rows": kept + report["duplicates_removed"],
        "duplicates_removed": report["duplicates_removed"],
        # Date columns were texts without a missing cell until they were parsed.
        "nulls_after_imputation": sum(n for c, n in missing.items() if c not in dates),
        "dates_converted": len(dates),
        "silver_rows": kept,
        "silver_columns": len(rows.columns),
        "silver_nulls": sum(missing.values()),
    }
    run_id = new_run_id()
    frame = spark.createDataFrame([(run_id, k, int(v)) for k, v in figures.items()],
                                  "run_id string, figure string, value bigint")
    stored = append_run(spark, frame.coalesce(1), target, "run_id", run_id)
    return spark.read.parquet(stored).select(F.lit(run_id).alias("run_id"), "figure", "value")


def record_silver_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build silver and keep the run's figures, so that runs can be compared."""
    return run_figures(spark, read_survey(spark, base_dir), job_dir(spark, "build_silver_survey", base_dir),
                       job_dir(spark, "record_silver_run", base_dir))


class StarCheckFailed(RuntimeError):
    """A key, uniqueness, length or foreign-key rule of the star does not hold."""


def verify_star(tables: dict[str, DataFrame], levels: DataFrame | None = None) -> None:
    """Fail when any constraint of the star is violated (nothing is written then).

    Facts may also refer to performance ``levels`` that are not among the tables to check."""
    failing = star.violations(key_checks(tables))
    if failing:
        raise StarCheckFailed(f"star constraints violated: {failing}")
    known = tables if levels is None else {**tables, "dim_performance": levels}
    # The key checks above have shown that no row dimension holds a key twice.
    orphans = orphan_facts(known, ["student_id", "lifestyle_id", "academic_id"]).limit(5).collect()
    if orphans:
        raise StarCheckFailed(f"fact rows without dimension rows, e.g. {orphans}")


def load_star(spark: SparkSession, silver: DataFrame, target: str) -> DataFrame:
    """Model, verify and publish the five star tables as one new version of ``target``.

    Write-audit-publish: the tables are staged once (dimensions before the fact) in a version
    no reader sees, every key rule is checked on the staged files, and only then is the
    version committed. A failed check removes the staged files and raises;
    the previous star stays current.
    """
    tables = model_star(silver)
    ordered = {k: tables[k] for k in ("dim_performance", "dim_student", "dim_lifestyle",
                                      "dim_academic", FACT)}
    version = stage_version(spark, target, ordered)
    staged = {name: spark.read.parquet(f"{version}/{name}") for name in ordered}
    try:
        verify_star(staged)
    except StarCheckFailed:
        discard_version(spark, version)
        raise
    commit_version(spark, version)
    return star.row_counts({k: staged[k] for k in (FACT, "dim_performance", "dim_student",
                                                   "dim_lifestyle", "dim_academic")})


def load_gold_star(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model silver survey rows as the gold star and replace the gold tables."""
    silver = survey_silver(spark, base_dir).rows
    return load_star(spark, silver, job_dir(spark, "load_gold_star", base_dir))


def store_results(spark: SparkSession, results: DataFrame, target: str, run_id: str) -> DataFrame:
    """Append one run's verdicts under ``run_id``; earlier runs stay untouched."""
    rows = results.select(F.lit(run_id).alias("run_id"), "suite_name", "rule_no", "rule_type",
                          "column_name", "success", "unexpected_count")
    stored = append_run(spark, rows, target, "run_id", run_id)
    return spark.read.parquet(stored).select(F.lit(run_id).alias("run_id"), "suite_name",
                                             "rule_no", "rule_type", "column_name", "success",
                                             "unexpected_count")


def store_validation_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the raw suite and append its verdicts to the results table under a new run id."""
    return store_results(spark, raw_results(spark, base_dir),
                         job_dir(spark, "store_validation_results", base_dir), new_run_id())


# --- reference SQL: the same answers stated in plain SQL (DuckDB dialect) ----------------------

# Numeric and text columns of the raw survey table, in table order.
SURVEY_NUMERIC = [
    "study_hours", "attendance", "assignment_completion", "midterm_score", "final_score",
    "project_score", "backlogs", "sleep_hours", "stress", "anxiety", "depression", "motivation",
    "concentration", "time_management", "self_discipline", "social_media_hours", "gaming_hours",
    "netflix_hours", "screen_time", "physical_activity", "junk_food_frequency", "caffeine_mg",
    "late_night_frequency", "procrastination_score", "family_income", "parental_education_level",
    "internet_quality", "library_visits", "online_courses_completed", "part_time_hours",
    "peer_study_group", "relationship_status", "hostel_student", "extracurricular_hours",
    "phone_unlocks_per_day", "previous_gpa", "class_participation", "weekly_study_sessions",
    "group_study_hours", "financial_stress", "gpa"]
SURVEY_TEXT = ["response_id", "campus_code", "submitted_at", "performance_level", "notes",
               "source_file"]

DROP_DUPLICATE_ROWS_SQL = "SELECT DISTINCT * FROM survey_responses"


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR isnan(CAST({c} AS DOUBLE)))"


IMPUTE_NUMERIC_MEDIANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"median(CAST({c} AS DOUBLE)) FILTER (WHERE NOT {_missing_sql(c)}) AS median, "
    f"CAST(count(*) FILTER (WHERE {_missing_sql(c)}) AS BIGINT) AS filled "
    f"FROM (SELECT DISTINCT * FROM survey_responses)" for c in SURVEY_NUMERIC)

FILL_MISSING_TEXT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS filled "
    f"FROM (SELECT DISTINCT * FROM survey_responses)" for c in SURVEY_TEXT)

PERFORMANCE_LEVEL_COUNTS_SQL = """
SELECT coalesce(performance_level, 'unknown') AS performance_level, CAST(count(*) AS BIGINT) AS count
FROM (SELECT DISTINCT * FROM survey_responses) GROUP BY 1 ORDER BY 2 DESC, 1
"""

# Local date-time text: date, optional time with optional fraction, optional zone (dropped).
_DATETIME_RE = (r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?)?"
                r"(?:Z|[+-]\d{2}(?::?\d{2})?)?$")


def _parse_sql(t: str) -> str:
    def g(i: int, default: str) -> str:
        return f"coalesce(nullif(regexp_extract({t}, '{_DATETIME_RE}', {i}), ''), '{default}')"
    text = (f"concat(regexp_extract({t}, '{_DATETIME_RE}', 1), '-', "
            f"regexp_extract({t}, '{_DATETIME_RE}', 2), '-', regexp_extract({t}, '{_DATETIME_RE}', 3), "
            f"' ', {g(4, '00')}, ':', {g(5, '00')}, ':', {g(6, '00')}, '.', "
            f"rpad(left(regexp_extract({t}, '{_DATETIME_RE}', 7), 6), 6, '0'))")
    return (f"(CASE WHEN regexp_full_match({t}, '{_DATETIME_RE}') AND CAST({g(6, '0')} AS INTEGER) < 60 "
            f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S.%f') END)")


PARSE_DETECTED_DATES_SQL = f"""
SELECT submitted_text, {_parse_sql('submitted_text')} AS submitted_at
FROM (SELECT DISTINCT submitted_at AS submitted_text FROM survey_responses
      WHERE submitted_at IS NOT NULL)
"""

LATE_SUBMISSION_REPORT_SQL = f"""
WITH d AS (
  SELECT campus_code,
         date_diff('microsecond', {_parse_sql('submitted_at')}, ingested_at) AS delay
  FROM survey_responses)
SELECT campus_code, CAST(count(*) AS BIGINT) AS rows, CAST(count(delay) AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE delay > 259200000000) AS BIGINT) AS late_rows,
       CASE WHEN max(delay) IS NULL THEN NULL ELSE sign(max(delay)) *
         ((2 * abs(CAST(max(delay) AS HUGEINT)) * 100 + 3600000000) // 7200000000) / 100.0
       END AS max_delay_hours
FROM d GROUP BY campus_code
"""

_RULE_BOUNDS = ("(r.min_value IS NULL OR isnan(r.min_value) OR {v} >= r.min_value) AND "
                "(r.max_value IS NULL OR isnan(r.max_value) OR {v} <= r.max_value)")

CHECK_ROW_COUNT_SQL = f"""
WITH n AS (SELECT CAST(count(*) AS BIGINT) AS row_count FROM survey_responses)
SELECT r.rule_no, n.row_count, {_RULE_BOUNDS.format(v='n.row_count')} AS success
FROM expectation_rules r CROSS JOIN n
WHERE r.suite_name = 'survey_raw_suite' AND r.rule_type = 'row_count_between'
"""

CHECK_COLUMN_COUNT_SQL = f"""
WITH n AS (SELECT CAST(count(*) AS INTEGER) AS column_count FROM information_schema.columns
           WHERE table_name = 'survey_responses')
SELECT r.rule_no, n.column_count, {_RULE_BOUNDS.format(v='n.column_count')} AS success
FROM expectation_rules r CROSS JOIN n
WHERE r.suite_name = 'survey_raw_suite' AND r.rule_type = 'column_count_between'
"""

CHECK_REQUIRED_COLUMNS_SQL = """
SELECT r.rule_no, r.column_name,
       r.column_name IN (SELECT column_name FROM information_schema.columns
                         WHERE table_name = 'survey_responses') AS success
FROM expectation_rules r
WHERE r.suite_name = 'survey_raw_suite' AND r.rule_type = 'column_exists'
"""

_NULLS_PER_COLUMN = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {_missing_sql(c)}) AS n, count(*) AS rows "
     f"FROM survey_responses" for c in SURVEY_NUMERIC]
    + [f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FROM survey_responses"
       for c in SURVEY_TEXT])

CHECK_NOT_NULL_SQL = f"""
WITH c AS ({_NULLS_PER_COLUMN})
SELECT r.rule_no, r.column_name, CAST(c.rows AS BIGINT) AS element_count,
       CAST(c.n AS BIGINT) AS null_count, coalesce(c.n = 0, false) AS success
FROM expectation_rules r LEFT JOIN c ON r.column_name = c.column_name
WHERE r.suite_name = 'survey_raw_suite' AND r.rule_type = 'not_null'
"""

_VALUES = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM survey_responses "
    f"WHERE NOT {_missing_sql(c)}" for c in SURVEY_NUMERIC)

CHECK_VALUE_RANGES_SQL = f"""
WITH v AS ({_VALUES}),
r AS (SELECT *, column_name IN (SELECT column_name FROM information_schema.columns
                                WHERE table_name = 'survey_responses') AS present
      FROM expectation_rules
      WHERE suite_name = 'survey_raw_suite' AND rule_type = 'values_between'),
c AS (SELECT r.rule_no, count(v.v) AS nonnull,
             count(*) FILTER (WHERE v.v IS NOT NULL AND NOT ({_RULE_BOUNDS.format(v='v.v')})) AS bad
      FROM r LEFT JOIN v ON r.column_name = v.column_name GROUP BY r.rule_no)
SELECT r.rule_no, r.column_name,
       CASE WHEN isnan(r.min_value) THEN NULL ELSE r.min_value END AS min_value,
       CASE WHEN isnan(r.max_value) THEN NULL ELSE r.max_value END AS max_value,
       CASE WHEN r.present THEN CAST(c.nonnull AS BIGINT) END AS nonnull_count,
       CASE WHEN r.present THEN CAST(c.bad AS BIGINT) END AS unexpected_count,
       CASE WHEN r.present AND c.nonnull > 0 THEN 100.0 * c.bad / c.nonnull END AS unexpected_percent,
       r.present AND c.bad = 0 AS success
FROM r LEFT JOIN c USING (rule_no)
"""

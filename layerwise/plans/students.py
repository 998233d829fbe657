"""Reports that count every student once, by the answer sheet that was the latest at the time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerwise.functions.numbers import nan_to_null, round_half_away, rounded_mean
from layerwise.functions.timestamps import parse_local_timestamp
from layerwise.operators.labels import label_spellings, with_labels
from layerwise.plans import survey

STUDENT = "response_id"
SUPPORTED = 20


def latest_rows(rows: DataFrame, tie_breakers: Sequence[str], *period: str) -> DataFrame:
    """Each student's row of the latest submission, within each value of the columns ``period``.

    Equal times are decided by ``ingested_at`` and then the highest ``tie_breakers``, nulls lowest. The
    result has these columns and ``submitted``. One struct per student and task is shuffled.
    """
    values = [nan_to_null(c, rows.schema[c].dataType).alias(c) for c in tie_breakers]
    row = F.struct(parse_local_timestamp("submitted_at").alias("submitted"), "ingested_at", *values)
    return rows.groupBy(STUDENT, *period).agg(F.max(row).alias("_row")).select(
        STUDENT, *period, "_row.*")


def level_report_by_month(raw: DataFrame) -> DataFrame:
    """(month, performance_level, students, avg_gpa) as of the end of each month with a submission."""
    level = "performance_level"
    timed = (raw.withColumn("month", F.trunc(parse_local_timestamp("submitted_at"), "month"))
             .where("month IS NOT NULL"))
    # One row per student and month; it counts until the month of the student's next submission.
    last = latest_rows(timed, ["gpa", level], "month")
    until = F.lead("month").over(Window.partitionBy(STUDENT).orderBy("month"))
    labelled = with_labels(last.withColumn("until", until), label_spellings(raw, [level]), [level])
    # The months are few: one value for each calendar month.
    months = [r["month"] for r in timed.select("month").distinct().orderBy("month").collect()]
    if not months:
        months = [None]
    counted = F.filter(F.array(*[F.lit(m).cast("date") for m in months]), lambda m: (
        m >= F.col("month")) & (F.col("until").isNull() | (m < F.col("until"))))
    return (labelled.select(F.explode(counted).alias("month"),
                            F.coalesce(level, F.lit(survey.FILL_VALUE)).alias(level), "gpa")
            .groupBy("month", level)
            .agg(F.count("*").alias("students"), rounded_mean("gpa", 2).alias("avg_gpa")))


def month_end_level_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Students and mean GPA per performance level as they stood at the end of each month."""
    return level_report_by_month(survey.read_survey(spark, base_dir))


def support_list(raw: DataFrame, most: int = SUPPORTED) -> DataFrame:
    """Per campus, the ``most`` students whose GPA fell most since the last semester.

    Students without a campus or one of the two values aren't listed. Each task keeps only its own first
    rows of a campus before they are shuffled, so a very large campus costs no more than others.
    """
    campus = "campus_code"
    fallen = (latest_rows(raw, ["gpa", "previous_gpa", campus])
              .withColumn("gpa_change", round_half_away(F.col("gpa") - F.col("previous_gpa"), 3))
              .where(F.col(campus).isNotNull() & (F.col("gpa_change") < 0)))
    labelled = with_labels(fallen, label_spellings(raw, [campus]), [campus])
    place = F.row_number().over(Window.partitionBy(campus).orderBy("gpa_change", STUDENT))
    return labelled.withColumn("place", place).where(F.col("place") <= most).select(
        campus, "place", STUDENT, "gpa", "previous_gpa", "gpa_change")


def campus_support_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """The students whom each campus's advisers should contact first."""
    return support_list(survey.read_survey(spark, base_dir))

"""Approximate statistics and models over the survey layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators import approx, cleaning, models
from layerwise.operators.cleaning import ORDER_COL
from layerwise.plans import survey
from layerwise.plans.gold import FACT, INCOME_CUTS
from layerwise.sources.tables import read_table

# Features of the GPA fit and of the level classifier.
FIT_FEATURES = ["study_hours", "attendance", "stress", "sleep_hours", "motivation",
                "procrastination_score", "final_score", "social_media_hours", "screen_time"]
CLASSIFIER_FEATURES = ["study_hours", "attendance", "assignment_completion", "stress",
                       "sleep_hours", "motivation", "procrastination_score",
                       "social_media_hours", "screen_time", "concentration",
                       "time_management", "self_discipline"]
# Study and lifestyle habits the clusters are formed on, and how many clusters.
CLUSTER_FEATURES = ["study_hours", "attendance", "sleep_hours", "stress", "motivation",
                    "procrastination_score", "social_media_hours", "screen_time",
                    "physical_activity", "gaming_hours"]
CLUSTERS = 4
HEAVY_SHARE = 0.05


def approx_income_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    q = approx.approx_quantiles(read_table(spark, base_dir, "dim_student"), "family_income",
                                INCOME_CUTS)
    return q.select(F.col("q")[0].alias("p33"), F.col("q")[1].alias("p66"))


def approx_gpa_decile_cuts(spark: SparkSession, base_dir: str) -> DataFrame:
    probs = [k / 10 for k in range(1, 10)]
    q = approx.approx_quantiles(read_table(spark, base_dir, FACT), "gpa", probs)
    return q.where(F.col("q").isNotNull()).select(
        F.posexplode("q").alias("_i", "gpa_cut")).select(
        (F.col("_i") + 1).cast("int").alias("k"), "gpa_cut")


def approx_distinct_respondents(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_distinct_per_group(survey.read_survey(spark, base_dir), "campus_code",
                                            "response_id", "approx_responses")


def approx_median_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = survey.deduplicated(spark, base_dir)
    return approx.approx_medians(rows, cleaning.numeric_columns(rows, None))


def approx_heavy_campuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_hitters(survey.read_survey(spark, base_dir), "campus_code", HEAVY_SHARE)


def gpa_linear_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-squares fit of GPA on nine habits over the silver rows."""
    return models.least_squares(survey.silver_rows(spark, base_dir), "gpa", FIT_FEATURES)


def performance_level_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the silver rows with a recognisable level and score every silver row."""
    silver = survey.survey_silver(spark, base_dir).rows.drop(ORDER_COL)
    model = models.train_level_classifier(silver, "performance_level", CLASSIFIER_FEATURES)
    return models.score_levels(model, silver, CLASSIFIER_FEATURES,
                               ["response_id", "performance_level"])


def habit_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster every silver row by its study and lifestyle habits."""
    silver = survey.survey_silver(spark, base_dir).rows.drop(ORDER_COL)
    return models.cluster_habits(silver, CLUSTER_FEATURES, CLUSTERS, ["response_id"])

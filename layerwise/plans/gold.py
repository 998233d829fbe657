"""Questions answered over the gold star (one fact, four dimensions).

Every job takes the folder that holds the star's Parquet tables. Joins are plain equi-joins:
the optimizer broadcasts the performance lookup from its file size and adaptive execution
re-plans any join whose measured side turns out small; the large dimension joins stay
sort-merge joins on their keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerwise.operators.analytics import (
    band, continuous_percentiles, grouped_means, tiles, with_bands,
)
from layerwise.operators.cleaning import missing_counts
from layerwise.operators.star import (
    TableSpec, key_constraint_violations, orphan_rows, row_counts, unreferenced_rows,
)
from layerwise.plans.storage import job_dir
from layerwise.sources.catalog import publish_tables
from layerwise.sources.tables import read_table, write_versioned

FACT = "fact_student_performance"
STAR_TABLES = (FACT, "dim_performance", "dim_student", "dim_lifestyle", "dim_academic")

# Attribute columns of each dimension, in table order.
STUDENT_ATTRIBUTES = ["relationship_status", "hostel_student", "parental_education_level",
                      "family_income", "internet_quality"]
LIFESTYLE_ATTRIBUTES = ["sleep_hours", "stress", "anxiety", "depression", "motivation",
                        "physical_activity", "junk_food_frequency", "caffeine_mg", "screen_time",
                        "social_media_hours", "gaming_hours", "netflix_hours",
                        "late_night_frequency", "phone_unlocks_per_day"]
ACADEMIC_ATTRIBUTES = ["study_hours", "weekly_study_sessions", "group_study_hours",
                       "library_visits", "online_courses_completed", "class_participation",
                       "peer_study_group", "extracurricular_hours", "part_time_hours", "backlogs",
                       "procrastination_score", "time_management", "self_discipline",
                       "concentration", "attendance", "assignment_completion"]
FACT_MEASURES = ["gpa", "midterm_score", "final_score", "project_score", "previous_gpa",
                 "financial_stress"]
FACT_KEYS = ["fact_id", "student_id", "lifestyle_id", "academic_id", "performance_id"]

# Income band labels, lowest first, and the percentiles that cut them.
INCOME_BANDS = ["Baixa Renda", "Média Renda", "Alta Renda"]
INCOME_CUTS = (0.33, 0.66)
TOP_DECILE = "Top 10%"
BOTTOM_DECILE = "Bottom 10%"

# Constraints of the five tables.
STAR_SPECS = [
    TableSpec(FACT, "fact_id", not_null=("student_id", "lifestyle_id", "academic_id",
                                         "performance_id")),
    TableSpec("dim_performance", "performance_id", not_null=("performance_level",),
              unique=("performance_level",), max_length={"performance_level": 20}),
    TableSpec("dim_student", "student_id"),
    TableSpec("dim_lifestyle", "lifestyle_id"),
    TableSpec("dim_academic", "academic_id"),
]


def read_star(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in STAR_TABLES}


# --- the five business questions -------------------------------------------------------------

def gpa_by_level(star: dict[str, DataFrame]) -> DataFrame:
    """Students and mean GPA, final and midterm score per performance level."""
    joined = star[FACT].join(star["dim_performance"], "performance_id")
    return (grouped_means(joined, ["performance_level"],
                          {"avg_gpa": "gpa", "avg_final_score": "final_score",
                           "avg_midterm_score": "midterm_score"}, count_name="total_students")
            .orderBy(F.desc_nulls_first("avg_gpa")))


def lifestyle_by_level(star: dict[str, DataFrame]) -> DataFrame:
    """Mean stress, sleep, screen time, social media time and motivation per level."""
    joined = (star[FACT].join(star["dim_performance"], "performance_id")
              .join(star["dim_lifestyle"], "lifestyle_id"))
    return (grouped_means(joined, ["performance_level"],
                          {"avg_stress": "stress", "avg_sleep_hours": "sleep_hours",
                           "avg_screen_time": "screen_time",
                           "avg_social_media_hours": "social_media_hours",
                           "avg_motivation": "motivation"})
            .orderBy(F.desc_nulls_first("avg_stress")))


def academic_by_level(star: dict[str, DataFrame]) -> DataFrame:
    """Mean study hours, attendance, assignment completion, procrastination and backlogs."""
    joined = (star[FACT].join(star["dim_performance"], "performance_id")
              .join(star["dim_academic"], "academic_id"))
    return (grouped_means(joined, ["performance_level"],
                          {"avg_study_hours": "study_hours", "avg_attendance": "attendance",
                           "avg_assignment_completion": "assignment_completion",
                           "avg_procrastination": "procrastination_score",
                           "avg_backlogs": "backlogs"})
            .orderBy(F.desc_nulls_first("avg_study_hours")))


def income_cut_points(dim_student: DataFrame) -> DataFrame:
    """One row (p33, p66): exact continuous percentiles of family income over all students."""
    return continuous_percentiles(dim_student, "family_income", INCOME_CUTS, ["p33", "p66"])


def income_bands_of(dim_student: DataFrame) -> DataFrame:
    """Every student with its income band."""
    cuts = income_cut_points(dim_student)
    banded = with_bands(dim_student.select("student_id", "family_income"), "family_income",
                        cuts, ["p33", "p66"], INCOME_BANDS, "faixa_renda")
    return banded.select("student_id", "family_income", "faixa_renda")


def income_band_gpa(star: dict[str, DataFrame]) -> DataFrame:
    """Mean GPA and final score per income band and parental education level."""
    students = star["dim_student"]
    cuts = income_cut_points(students)
    joined = star[FACT].join(students, "student_id").crossJoin(F.broadcast(cuts))
    banded = joined.withColumn("faixa_renda", band(F.col("family_income"),
                                                   [F.col("p33"), F.col("p66")], INCOME_BANDS))
    out = grouped_means(banded, ["faixa_renda", "parental_education_level"],
                        {"avg_gpa": "gpa", "avg_final_score": "final_score"},
                        count_name="total_students", count_first=False)
    return out.orderBy(F.asc_nulls_last("faixa_renda"), F.asc_nulls_last("parental_education_level"))


def gpa_order():
    return [F.col("gpa").asc_nulls_last(), F.col("student_id").asc(), F.col("fact_id").asc()]


def cohort_label(decile):
    return (F.when(decile == 10, F.lit(TOP_DECILE))
            .when(decile == 1, F.lit(BOTTOM_DECILE)))


def top_vs_bottom(star: dict[str, DataFrame]) -> DataFrame:
    """Top and bottom GPA deciles compared on study and lifestyle habits."""
    joined = (star[FACT].select("fact_id", "student_id", "academic_id", "lifestyle_id", "gpa")
              .join(star["dim_academic"].select("academic_id", "study_hours", "attendance",
                                                "procrastination_score"), "academic_id")
              .join(star["dim_lifestyle"].select("lifestyle_id", "stress", "sleep_hours",
                                                 "motivation"), "lifestyle_id"))
    ranked = tiles(joined, gpa_order(), 10, "_rank", "_decile")
    cohorts = ranked.where(F.col("_decile").isin(1, 10)).withColumn(
        "grupo", cohort_label(F.col("_decile")))
    out = grouped_means(cohorts, ["grupo"],
                        {"avg_gpa": "gpa", "avg_study_hours": "study_hours",
                         "avg_attendance": "attendance",
                         "avg_procrastination": "procrastination_score",
                         "avg_stress": "stress", "avg_sleep": "sleep_hours",
                         "avg_motivation": "motivation"}, count_name="alunos")
    return out.orderBy(F.desc_nulls_first("avg_gpa"))


# --- building blocks of those questions ------------------------------------------------------

def gpa_deciles_of(fact: DataFrame) -> DataFrame:
    """Every fact row with its GPA rank and decile over the whole table."""
    ranked = tiles(fact.select("fact_id", "student_id", "gpa"), gpa_order(), 10, "gpa_rank",
                   "decile")
    return ranked.select("fact_id", "student_id", "gpa", F.col("gpa_rank").cast("long"),
                         F.col("decile").cast("int"))


def extreme_deciles_of(fact: DataFrame) -> DataFrame:
    """Only the bottom and top decile rows, labelled as cohorts."""
    deciles = gpa_deciles_of(fact).where(F.col("decile").isin(1, 10))
    return deciles.select("fact_id", "gpa", "decile", cohort_label(F.col("decile")).alias("grupo"))


def denormalize(star: dict[str, DataFrame]) -> DataFrame:
    """Each fact row joined to its four dimensions as one wide row."""
    joined = (star[FACT].join(star["dim_performance"], "performance_id")
              .join(star["dim_student"], "student_id")
              .join(star["dim_lifestyle"], "lifestyle_id")
              .join(star["dim_academic"], "academic_id"))
    return joined.select(*FACT_KEYS, *FACT_MEASURES, "performance_level", *STUDENT_ATTRIBUTES,
                         *LIFESTYLE_ATTRIBUTES, *ACADEMIC_ATTRIBUTES)


def key_checks(star: dict[str, DataFrame]) -> DataFrame:
    """Key, not-null, unique and length violations of the five tables."""
    return key_constraint_violations(star, STAR_SPECS)


def orphan_facts(star: dict[str, DataFrame],
                 unique_dimension_keys: Sequence[str] = ()) -> DataFrame:
    """Fact rows whose foreign keys are NULL or find no dimension row (see :func:`orphan_rows`)."""
    return orphan_rows(star[FACT], "fact_id", [
        ("student_id", star["dim_student"], "student_id"),
        ("lifestyle_id", star["dim_lifestyle"], "lifestyle_id"),
        ("academic_id", star["dim_academic"], "academic_id"),
        ("performance_id", star["dim_performance"], "performance_id")], unique_dimension_keys)


def unreferenced_dimensions(star: dict[str, DataFrame]) -> DataFrame:
    """Dimension rows no fact row refers to."""
    return unreferenced_rows(star[FACT], [
        ("dim_student", "student_id", star["dim_student"], "student_id"),
        ("dim_lifestyle", "lifestyle_id", star["dim_lifestyle"], "lifestyle_id"),
        ("dim_academic", "academic_id", star["dim_academic"], "academic_id"),
        ("dim_performance", "performance_id", star["dim_performance"], "performance_id")])


def star_row_counts(star: dict[str, DataFrame]) -> DataFrame:
    return row_counts({name: star[name] for name in STAR_TABLES})


def register_star_views(spark: SparkSession, star: dict[str, DataFrame]) -> None:
    """Expose the star tables to SQL under their own names."""
    for name, df in star.items():
        df.createOrReplaceTempView(name)


# --- jobs over a folder of star tables -------------------------------------------------------

def avg_gpa_by_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return gpa_by_level(read_star(spark, base_dir))


def lifestyle_by_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return lifestyle_by_level(read_star(spark, base_dir))


def academic_habits_by_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return academic_by_level(read_star(spark, base_dir))


def income_band_vs_gpa(spark: SparkSession, base_dir: str) -> DataFrame:
    return income_band_gpa(read_star(spark, base_dir))


def top_vs_bottom_gpa_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_vs_bottom(read_star(spark, base_dir))


def denormalized_star(spark: SparkSession, base_dir: str) -> DataFrame:
    return denormalize(read_star(spark, base_dir))


# The columns that the catalog's tables are joined on.
JOIN_KEYS = {FACT: "student_id", "dim_student": "student_id", "dim_lifestyle": "lifestyle_id",
             "dim_academic": "academic_id"}


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: its place, type, and how many rows lack a value."""
    rows = []
    for name, table in tables.items():
        total = table.count()
        missing = {r["column_name"]: r["filled"] for r in missing_counts(table, table.columns).collect()}
        rows += [(name, f.name, i, f.dataType.simpleString(), total, missing[f.name])
                 for i, f in enumerate(table.schema.fields, 1)]
    return next(iter(tables.values())).sparkSession.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, "
              "row_count bigint, null_count bigint")


def publish_gold_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the star as catalog tables under their own names; returns their data dictionary."""
    return data_dictionary(publish_tables(spark, read_star(spark, base_dir), JOIN_KEYS,
                                          job_dir(spark, "publish_gold_catalog", base_dir)))


def income_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return income_cut_points(read_table(spark, base_dir, "dim_student"))


def income_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    return income_bands_of(read_table(spark, base_dir, "dim_student"))


def gpa_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return gpa_deciles_of(read_table(spark, base_dir, FACT))


def extreme_deciles(spark: SparkSession, base_dir: str) -> DataFrame:
    return extreme_deciles_of(read_table(spark, base_dir, FACT))


def check_key_constraints(spark: SparkSession, base_dir: str) -> DataFrame:
    return key_checks(read_star(spark, base_dir))


def check_orphan_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_facts(read_star(spark, base_dir))


def unreferenced_dimension_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return unreferenced_dimensions(read_star(spark, base_dir))


def gold_table_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return star_row_counts(read_star(spark, base_dir))


# --- ad hoc SQL and the published report -------------------------------------------------------

# An analyst question asked in SQL over the star: GPA and final score by hostel residence and
# performance level, for levels with at least one student.
HOSTEL_LEVEL_SQL = """
SELECT s.hostel_student, p.performance_level, COUNT(*) AS students,
       AVG(f.gpa) AS avg_gpa, AVG(f.final_score) AS avg_final_score
FROM fact_student_performance f
JOIN dim_student s ON f.student_id = s.student_id
JOIN dim_performance p ON f.performance_id = p.performance_id
GROUP BY s.hostel_student, p.performance_level
"""


def run_sql(spark: SparkSession, star: dict[str, DataFrame], sql: str) -> DataFrame:
    """Run SQL text over the star tables, each visible under its own name."""
    register_star_views(spark, star)
    return spark.sql(sql)


def adhoc_sql_over_star(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_sql(spark, read_star(spark, base_dir), HOSTEL_LEVEL_SQL)


def report_rows(question: str, answer: DataFrame, keys: list[str]) -> DataFrame:
    """One answer in the report's long form: (question, group_key, metric, value)."""
    metrics = [c for c in answer.columns if c not in keys]
    key = F.concat_ws(" | ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys])
    return answer.select(F.lit(question).alias("question"), key.alias("group_key"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                      F.col(m).cast("double").alias("value"))
                                             for m in metrics])).alias("_m")) \
        .select("question", "group_key", "_m.metric", "_m.value")


def answers_report(star: dict[str, DataFrame]) -> DataFrame:
    """The five business answers as one long report."""
    parts = [report_rows("avg_gpa_by_performance", gpa_by_level(star), ["performance_level"]),
             report_rows("lifestyle_by_performance", lifestyle_by_level(star), ["performance_level"]),
             report_rows("academic_habits_by_performance", academic_by_level(star),
                         ["performance_level"]),
             report_rows("income_band_vs_gpa", income_band_gpa(star),
                         ["faixa_renda", "parental_education_level"]),
             report_rows("top_vs_bottom_gpa_decile", top_vs_bottom(star), ["grupo"])]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_answers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the five questions and publish them as one report table."""
    report = answers_report(read_star(spark, base_dir))
    version = write_versioned(spark, job_dir(spark, "business_answers", base_dir),
                              {"report": report})
    return spark.read.parquet(f"{version}/report")


# --- reference SQL: the same answers stated in plain SQL (DuckDB dialect) ----------------------

INCOME_CUTS_SQL = """
SELECT quantile_cont(family_income, 0.33) AS p33, quantile_cont(family_income, 0.66) AS p66
FROM dim_student
"""

INCOME_BAND_SQL = """CASE WHEN s.family_income < c.p33 THEN 'Baixa Renda'
            WHEN s.family_income < c.p66 THEN 'Média Renda' ELSE 'Alta Renda' END"""

INCOME_PERCENTILES_SQL = INCOME_CUTS_SQL

INCOME_BANDS_SQL = f"""
WITH c AS ({INCOME_CUTS_SQL})
SELECT s.student_id, s.family_income, {INCOME_BAND_SQL} AS faixa_renda
FROM dim_student s CROSS JOIN c
"""

GPA_DECILES_SQL = """
SELECT fact_id, student_id, gpa,
       CAST(row_number() OVER w AS BIGINT) AS gpa_rank, CAST(ntile(10) OVER w AS INTEGER) AS decile
FROM fact_student_performance
WINDOW w AS (ORDER BY gpa ASC NULLS LAST, student_id, fact_id)
"""

EXTREME_DECILES_SQL = f"""
SELECT fact_id, gpa, decile,
       CASE WHEN decile = 10 THEN 'Top 10%' ELSE 'Bottom 10%' END AS grupo
FROM ({GPA_DECILES_SQL}) WHERE decile IN (1, 10)
"""

DENORMALIZED_STAR_SQL = f"""
SELECT {', '.join('f.' + c for c in FACT_KEYS + FACT_MEASURES)}, p.performance_level,
       {', '.join('s.' + c for c in STUDENT_ATTRIBUTES)},
       {', '.join('l.' + c for c in LIFESTYLE_ATTRIBUTES)},
       {', '.join('a.' + c for c in ACADEMIC_ATTRIBUTES)}
FROM fact_student_performance f
JOIN dim_performance p ON f.performance_id = p.performance_id
JOIN dim_student s ON f.student_id = s.student_id
JOIN dim_lifestyle l ON f.lifestyle_id = l.lifestyle_id
JOIN dim_academic a ON f.academic_id = a.academic_id
"""


def _key_check_sql(table: str, column: str, check: str) -> str:
    if check in ("key_null", "not_null"):
        count = f"count(*) FILTER (WHERE {column} IS NULL)"
        return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{check}' AS check_name, "
                f"CAST({count} AS BIGINT) AS violations FROM {table}")
    if check == "max_length":
        return (f"SELECT '{table}', '{column}', '{check}', "
                f"CAST(count(*) FILTER (WHERE length({column}) > 20) AS BIGINT) FROM {table}")
    return (f"SELECT '{table}', '{column}', '{check}', CAST(coalesce(sum(n), 0) AS BIGINT) FROM "
            f"(SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} "
            f"HAVING count(*) > 1)")


CHECK_KEY_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    [_key_check_sql(FACT, "fact_id", "key_null"), _key_check_sql(FACT, "fact_id", "key_duplicate")]
    + [_key_check_sql(FACT, c, "not_null") for c in ("student_id", "lifestyle_id", "academic_id",
                                                     "performance_id")]
    + [_key_check_sql("dim_performance", "performance_id", "key_null"),
       _key_check_sql("dim_performance", "performance_id", "key_duplicate"),
       _key_check_sql("dim_performance", "performance_level", "not_null"),
       _key_check_sql("dim_performance", "performance_level", "unique"),
       _key_check_sql("dim_performance", "performance_level", "max_length")]
    + [q for t, k in (("dim_student", "student_id"), ("dim_lifestyle", "lifestyle_id"),
                      ("dim_academic", "academic_id"))
       for q in (_key_check_sql(t, k, "key_null"), _key_check_sql(t, k, "key_duplicate"))])

CHECK_ORPHAN_FACTS_SQL = """
SELECT fact_id, missing FROM (
  SELECT f.fact_id, list_filter([
      CASE WHEN s.student_id IS NULL THEN 'student_id' END,
      CASE WHEN l.lifestyle_id IS NULL THEN 'lifestyle_id' END,
      CASE WHEN a.academic_id IS NULL THEN 'academic_id' END,
      CASE WHEN p.performance_id IS NULL THEN 'performance_id' END], lambda x: x IS NOT NULL) AS missing
  FROM fact_student_performance f
  LEFT JOIN (SELECT DISTINCT student_id FROM dim_student) s ON f.student_id = s.student_id
  LEFT JOIN (SELECT DISTINCT lifestyle_id FROM dim_lifestyle) l ON f.lifestyle_id = l.lifestyle_id
  LEFT JOIN (SELECT DISTINCT academic_id FROM dim_academic) a ON f.academic_id = a.academic_id
  LEFT JOIN (SELECT DISTINCT performance_id FROM dim_performance) p
         ON f.performance_id = p.performance_id)
WHERE len(missing) > 0
"""

UNREFERENCED_DIMENSION_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS BIGINT) AS key_value FROM {t} "
    f"WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {k} FROM {FACT} WHERE {k} IS NOT NULL)"
    for t, k in (("dim_student", "student_id"), ("dim_lifestyle", "lifestyle_id"),
                 ("dim_academic", "academic_id"), ("dim_performance", "performance_id")))

GOLD_TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in STAR_TABLES)

"""Common analysis schema across the two countries' surveys, and renames across survey years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.plans import common
from riskframe.plans.sql_common import CURRENT_CTE
from riskframe.sources.tables import RESPONSES_SCHEMA, read_table
from riskframe.sources.waves import declared_columns, stack_waves

HARMONIZED = ["source", "id", "wave", "w", "bmi", "diabetes", "sex", "bp", "age_years"]


def abroad_common(abroad: DataFrame) -> DataFrame:
    """Second country's interviews on the common schema; BMI derived and kept within 12-98."""
    unknown = [999.0, 777.0]
    h, wt = F.col("height_cm"), F.col("weight_kg")
    ok = h.isNotNull() & wt.isNotNull() & ~h.isin(unknown) & ~wt.isin(unknown)
    bmi = F.when(ok, wt / F.pow(h / 100.0, 2))
    preg = F.coalesce(F.col("pregnancy_only") == 1, F.lit(False))
    diabetes = (F.when((F.col("diabetes_answer") == 1) & ~preg, 1)
                .when((F.col("diabetes_answer") == 2) | ((F.col("diabetes_answer") == 1) & preg), 0))
    sx = F.lower(F.trim(F.col("sex")))
    sex = F.when(sx.startswith("m"), 1).when(sx.startswith("f"), 0)
    bp = F.when(F.col("bp_answer") == 1, 1).when(F.col("bp_answer") == 2, 0)
    out = abroad.select(F.lit("abroad").alias("source"), F.col("interview_id").alias("id"),
                        F.col("survey_year").alias("wave"), F.col("sample_weight").alias("w"), bmi.alias("bmi"),
                        diabetes.cast("int").alias("diabetes"), sex.cast("int").alias("sex"), bp.cast("int").alias("bp"),
                        F.col("age_years").cast("int").alias("age_years"))
    return out.filter(F.col("bmi").between(12, 98))


def home_common(current: DataFrame) -> DataFrame:
    """Home survey (current records) on the common schema."""
    bmi = F.col("bmi_x100") / 100.0
    diabetes = F.when(F.col("diabetes_code") == 1, 1).when(F.col("diabetes_code").isin(2, 3), 0)
    sex = F.when(F.col("sex_code") == 1, 1).when(F.col("sex_code") == 2, 0)
    bp = F.when(F.col("bp_code") == 2, 1).when(F.col("bp_code") == 1, 0)
    out = current.select(F.lit("home").alias("source"), F.col("record_id").alias("id"), "wave",
                         F.col("final_weight").alias("w"), bmi.alias("bmi"), diabetes.cast("int").alias("diabetes"),
                         sex.cast("int").alias("sex"), bp.cast("int").alias("bp"),
                         F.lit(None).cast("int").alias("age_years"))
    return out.filter(F.col("bmi").between(12, 98))


def harmonize_abroad(spark: SparkSession, root: str) -> DataFrame:
    """Both countries' interviews on one schema under a source tag."""
    return home_common(common.current(spark, root)).unionByName(
        abroad_common(read_table(spark, root, "abroad_interviews")))


def align_waves(spark: SparkSession, root: str) -> DataFrame:
    """Every year's interviews under the names of the current table, with the questions that all years asked."""
    columns = declared_columns(read_table(spark, root, "wave_columns"))
    tables = {wave: read_table(spark, root, f"interviews_{wave}") for wave in columns}
    return stack_waves(tables, columns, "record_id", RESPONSES_SCHEMA, ignore=("form_version",))


ALIGN_WAVES_SQL = """
SELECT 2013 AS wave, record_id, weight_a AS final_weight, diabet2 AS diabetes_code, hibp4 AS bp_code, chol1 AS chol_high_code,
  bmi4 AS bmi_x100, q21 AS smoked_code, q22 AS stroke_code, q31 AS active_code, health AS gen_health_code, sex AS sex_code,
  agegrp AS age_band, income1 AS income_code FROM interviews_2013
UNION ALL
SELECT 2014, record_id, weight_b, diabet3, hibp5, chol2, bmi5, q21, q22, q31, health, sex, agegrp, income2 FROM interviews_2014
UNION ALL
SELECT 2015, record_id, weight_b, diabet3, hibp5, chol2, bmi5, q22, q23, q31, health, sex, agegrp, income2 FROM interviews_2015
UNION ALL
SELECT 2016, record_id, weight_c, diabet4, hibp6, chol3, bmi5, q23, q21, q30, health2, sex2, agegrp, income3 FROM interviews_2016
"""

HARMONIZE_ABROAD_SQL = f"""
WITH {CURRENT_CTE},
home AS (
  SELECT 'home' AS source, record_id AS id, wave, final_weight AS w, bmi_x100 / 100.0 AS bmi,
    CASE WHEN diabetes_code = 1 THEN 1 WHEN diabetes_code IN (2, 3) THEN 0 END AS diabetes,
    CASE sex_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS sex,
    CASE bp_code WHEN 2 THEN 1 WHEN 1 THEN 0 END AS bp, CAST(NULL AS INTEGER) AS age_years
  FROM cur
),
ab AS (
  SELECT 'abroad' AS source, interview_id AS id, survey_year AS wave, sample_weight AS w,
    CASE WHEN height_cm IS NOT NULL AND weight_kg IS NOT NULL AND height_cm NOT IN (999, 777) AND weight_kg NOT IN (999, 777)
      THEN weight_kg / ((height_cm / 100.0) ^ 2) END AS bmi,
    CASE WHEN diabetes_answer = 1 AND coalesce(pregnancy_only = 1, false) = false THEN 1
         WHEN diabetes_answer = 2 OR (diabetes_answer = 1 AND pregnancy_only = 1) THEN 0 END AS diabetes,
    CASE WHEN starts_with(lower(trim(sex)), 'm') THEN 1 WHEN starts_with(lower(trim(sex)), 'f') THEN 0 END AS sex,
    CASE bp_answer WHEN 1 THEN 1 WHEN 2 THEN 0 END AS bp, age_years
  FROM abroad_interviews
)
SELECT * FROM home WHERE bmi BETWEEN 12 AND 98
UNION ALL SELECT * FROM ab WHERE bmi BETWEEN 12 AND 98
"""

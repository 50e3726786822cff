"""SQL building blocks (DuckDB dialect) shared by the SQL statements of the analyses.

These state, independently of the Spark code, what the recoded and current
tables are.  Tests run each analysis's SQL over the same Parquet tables and
compare results.
"""

CURRENT_CTE = """
cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) AS _rn
    FROM responses) WHERE _rn = 1
)"""

# Recoded columns over cur: invalid or unmapped codes become NULL.
RECODE_SELECT = """
  CASE diabetes_code WHEN 1 THEN 2 WHEN 4 THEN 1 WHEN 2 THEN 0 WHEN 3 THEN 0 END AS diabetes,
  CASE bp_code WHEN 1 THEN 0 WHEN 2 THEN 1 END AS bp,
  CASE chol_high_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS chol_high,
  CASE chol_check_code WHEN 1 THEN 1 WHEN 2 THEN 0 WHEN 3 THEN 0 END AS chol_check,
  CAST(bmi_x100 // 100 + CASE WHEN bmi_x100 % 100 > 50 OR (bmi_x100 % 100 = 50 AND (bmi_x100 // 100) % 2 = 1)
       THEN 1 ELSE 0 END AS INTEGER) AS bmi,
  CASE smoked_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS smoked,
  CASE stroke_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS stroke,
  CASE heart_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS heart,
  CASE active_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS active,
  CASE fruit_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS fruit,
  CASE veg_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS veg,
  CASE heavy_drink_code WHEN 1 THEN 0 WHEN 2 THEN 1 END AS heavy_drink,
  CASE insured_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS insured,
  CASE cost_barrier_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS cost_barrier,
  CASE WHEN gen_health_code BETWEEN 1 AND 5 THEN gen_health_code END AS gen_health,
  CASE WHEN mental_days = 88 THEN 0 WHEN mental_days BETWEEN 1 AND 30 THEN mental_days END AS mental_days,
  CASE WHEN physical_days = 88 THEN 0 WHEN physical_days BETWEEN 1 AND 30 THEN physical_days END AS physical_days,
  CASE walk_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS walk,
  CASE sex_code WHEN 1 THEN 1 WHEN 2 THEN 0 END AS sex,
  CASE WHEN age_band BETWEEN 1 AND 13 THEN age_band END AS age_band,
  CASE WHEN education_code BETWEEN 1 AND 6 THEN education_code END AS education,
  CASE WHEN income_code BETWEEN 1 AND 8 THEN income_code END AS income"""

KEEP_ALL_CTE = f"""
keep_all AS (
  SELECT record_id, wave, stratum, psu, final_weight,{RECODE_SELECT}
  FROM cur
)"""

# First failing discard step; 0 = a null in any of the 22 answers.
STEP_CASE = """
  CASE
    WHEN diabetes_code IS NULL OR bp_code IS NULL OR chol_high_code IS NULL OR chol_check_code IS NULL
      OR bmi_x100 IS NULL OR smoked_code IS NULL OR stroke_code IS NULL OR heart_code IS NULL
      OR active_code IS NULL OR fruit_code IS NULL OR veg_code IS NULL OR heavy_drink_code IS NULL
      OR insured_code IS NULL OR cost_barrier_code IS NULL OR gen_health_code IS NULL
      OR mental_days IS NULL OR physical_days IS NULL OR walk_code IS NULL OR sex_code IS NULL
      OR age_band IS NULL OR education_code IS NULL OR income_code IS NULL THEN 0
    WHEN diabetes_code IN (7, 9) THEN 1
    WHEN bp_code = 9 THEN 2
    WHEN chol_high_code IN (7, 9) THEN 3
    WHEN chol_check_code = 9 THEN 4
    WHEN smoked_code IN (7, 9) THEN 5
    WHEN stroke_code IN (7, 9) THEN 6
    WHEN active_code = 9 THEN 7
    WHEN fruit_code = 9 THEN 8
    WHEN veg_code = 9 THEN 9
    WHEN heavy_drink_code = 9 THEN 10
    WHEN insured_code IN (7, 9) THEN 11
    WHEN cost_barrier_code IN (7, 9) THEN 12
    WHEN gen_health_code IN (7, 9) THEN 13
    WHEN mental_days IN (77, 99) THEN 14
    WHEN physical_days IN (77, 99) THEN 15
    WHEN walk_code IN (7, 9) THEN 16
    WHEN age_band = 14 THEN 17
    WHEN education_code = 9 THEN 18
    WHEN income_code IN (77, 99) THEN 19
  END"""

EXTRACT_CTE = f"""
stepped AS (SELECT *, {STEP_CASE} AS excluded_at FROM cur),
extract AS (
  SELECT record_id, wave,{RECODE_SELECT}
  FROM stepped WHERE excluded_at IS NULL
)"""

BINARY_ROWS_CTE = """
bin AS (
  SELECT *, CASE WHEN diabetes = 2 THEN 1 ELSE 0 END AS y, final_weight AS w
  FROM keep_all WHERE diabetes IN (0, 2) AND final_weight > 0
)"""

# Fixed screening score on raw codes: y = 1 for code 1, 0 for 2 or 3.
SCORED_CTE = """
scored AS (
  SELECT record_id, wave, CASE WHEN diabetes_code = 1 THEN 1 ELSE 0 END AS y,
    1.0 / (1.0 + exp(4.5 - 0.3 * age_band - 0.87 * (CASE WHEN bp_code = 2 THEN 1 ELSE 0 END)
                     - 0.61 * (CASE WHEN gen_health_code >= 4 THEN 1 ELSE 0 END))) AS p,
    final_weight AS w
  FROM cur
  WHERE diabetes_code IN (1, 2, 3) AND age_band BETWEEN 1 AND 13 AND bp_code BETWEEN 1 AND 2
    AND gen_health_code BETWEEN 1 AND 5
)"""

WEIGHTED_CTE = """
wy AS (
  SELECT *, CASE WHEN diabetes_code = 1 THEN 1 ELSE 0 END AS y, final_weight AS w
  FROM cur WHERE final_weight > 0 AND diabetes_code IN (1, 2, 3)
)"""

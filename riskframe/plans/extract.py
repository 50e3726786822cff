"""Current-record table, analysis extract, exclusion cascade and the wide modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions import codes
from riskframe.plans import common
from riskframe.plans.sql_common import CURRENT_CTE, EXTRACT_CTE, KEEP_ALL_CTE
from riskframe.sources.current import merge_deliveries
from riskframe.sources.tables import RESPONSES_SCHEMA, read_table

CURRENT_COLUMNS = ["record_id", "revision", "wave", "state_code", "final_weight", "diabetes_code",
                   "bmi_x100", "income_code", "received_ts", "batch_file"]


def current_records_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The current table after merging every delivery: one row per record, latest revision."""
    return merge_deliveries(None, read_table(spark, root, "responses")).select(*CURRENT_COLUMNS)


def write_current_table(current: DataFrame, out_dir: str) -> None:
    """Write the current table (all delivered columns) partitioned by wave."""
    current.write.mode("overwrite").partitionBy("wave").option("compression", "zstd").parquet(out_dir)


def recode_keep_all(spark: SparkSession, root: str) -> DataFrame:
    """Every current record with the 22 recoded answers; invalid codes become null."""
    return common.keep_all(spark, root)


def survey_extract_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Complete valid records with record_id, wave and the 22 recoded answers."""
    return common.extract(spark, root)


def exclusion_cascade_from(stepped: DataFrame) -> DataFrame:
    """Excluded and remaining records per discard step, from records tagged ``excluded_at``."""
    spark = stepped.sparkSession
    steps = spark.createDataFrame(codes.step_names(), "step int, variable string")
    counts = stepped.groupBy("excluded_at").count()
    total = stepped.agg(F.count(F.lit(1)).alias("total"))
    joined = (steps.join(F.broadcast(counts), steps.step == counts.excluded_at, "left")
              .crossJoin(F.broadcast(total)))
    run = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    excluded = F.coalesce(F.col("count"), F.lit(0)).cast("bigint")
    return joined.select("step", "variable", excluded.alias("excluded"),
                         (F.col("total") - F.sum(excluded).over(run)).cast("bigint").alias("remaining"))


def exclusion_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Records charged to each ordered discard rule and the records left after it."""
    return exclusion_cascade_from(common.with_exclusion(common.current(spark, root)))


def write_extract_outputs(spark: SparkSession, root: str, out_dir: str) -> None:
    """Write the kept table, the excluded records with their step, and the cascade."""
    stepped = common.with_exclusion(common.current(spark, root))
    kept = stepped.filter(F.col("excluded_at").isNull()).select(
        "record_id", "wave", *[codes.recode(c) for c in codes.ANALYSIS_COLUMNS])
    kept.write.mode("overwrite").partitionBy("wave").parquet(f"{out_dir}/kept")
    stepped.filter(F.col("excluded_at").isNotNull()).select("record_id", "wave", "excluded_at") \
        .write.mode("overwrite").parquet(f"{out_dir}/excluded")
    exclusion_cascade_from(stepped).write.mode("overwrite").parquet(f"{out_dir}/cascade")


WIDE_DESIGN = ["record_id", "wave", "stratum", "psu", "final_weight"]


def wide_answers() -> list[Column]:
    """BMI and the answers of the wide table, nonresponse as null."""
    return [codes.bmi_value().alias("bmi"), *[codes.masked(c) for c in codes.WIDE_ANSWER_COLUMNS]]


def wide_features_from(current: DataFrame) -> DataFrame:
    """Wide modelling table: per-column nonresponse masks, binary target, design columns."""
    missing = [c for c in codes.WIDE_ANSWER_COLUMNS + ["bmi_x100"] + WIDE_DESIGN if c not in current.columns]
    if missing:
        raise ValueError(f"source lacks required columns: {missing}")
    rows = current.filter(F.col("diabetes_code").isin(1, 2, 3))
    return rows.select(
        "record_id", (F.col("diabetes_code") == 1).cast("tinyint").alias("y"), "wave", "stratum", "psu",
        "final_weight", *wide_answers())


def wide_feature_build(spark: SparkSession, root: str) -> DataFrame:
    return wide_features_from(common.current(spark, root))


def write_wide_table(wide: DataFrame, out_dir: str) -> None:
    wide.write.mode("overwrite").partitionBy("wave").option("compression", "zstd").parquet(out_dir)


WIDE_FEATURES = ["bmi"] + codes.WIDE_ANSWER_COLUMNS


def missingness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of missing values per wide feature column, and the columns above 15%."""
    wide = wide_feature_build(spark, root)
    agg = wide.agg(F.count(F.lit(1)).alias("rows"),
                   *[F.count_if(F.col(c).isNull()).alias(f"m__{c}") for c in WIDE_FEATURES])
    per_col = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("rows").cast("bigint").alias("rows"),
                 F.col(f"m__{c}").cast("bigint").alias("missing")) for c in WIDE_FEATURES])).alias("r")
    ).select("r.*").withColumn("share", F.col("missing") / F.col("rows"))
    per_col = per_col.withColumn("over", F.col("share") > 0.15)
    mean_row = per_col.agg(F.avg("share").alias("share")).select(
        F.lit("__mean__").alias("column"), F.lit(None).cast("bigint").alias("rows"),
        F.lit(None).cast("bigint").alias("missing"), "share", F.lit(None).cast("boolean").alias("over"))
    return per_col.unionByName(mean_row)


RECONCILE_SKIP = {"revision", "received_ts", "batch_file"}


def corrections_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Agreement per column between each record's original delivery and its correction."""
    rows = read_table(spark, root, "responses").dropDuplicates(["record_id", "revision"])
    cols = [f.name for f in RESPONSES_SCHEMA.fields if f.name not in RECONCILE_SKIP]
    r0 = rows.filter(F.col("revision") == 0).select(*[F.col(c).alias(f"o_{c}") for c in cols])
    r1 = rows.filter(F.col("revision") == 1).select(*[F.col(c).alias(f"n_{c}") for c in cols])
    pairs = r0.join(r1, F.col("o_record_id") == F.col("n_record_id"), "inner")
    eq = {c: F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}")) for c in cols}
    every = F.lit(True)
    for c in cols:
        every = every & eq[c]
    agg = pairs.agg(F.count(F.lit(1)).alias("pairs"),
                    *[F.count_if(eq[c]).alias(f"e__{c}") for c in cols], F.count_if(every).alias("e____row__"))
    names = cols + ["__row__"]
    out = agg.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col("pairs").cast("bigint").alias("pairs"),
                 F.col(f"e__{c}").cast("bigint").alias("equal")) for c in names])).alias("r")).select("r.*")
    return out.withColumn("share", F.try_divide(F.col("equal"), F.col("pairs")))


CURRENT_RECORDS_UPSERT_SQL = f"""
WITH {CURRENT_CTE}
SELECT record_id, revision, wave, state_code, final_weight, diabetes_code, bmi_x100, income_code,
  received_ts, batch_file FROM cur
"""

RECODE_KEEP_ALL_SQL = f"""
WITH {CURRENT_CTE}, {KEEP_ALL_CTE}
SELECT * FROM keep_all
"""

SURVEY_EXTRACT_REBUILD_SQL = f"""
WITH {CURRENT_CTE}, {EXTRACT_CTE}
SELECT * FROM extract
"""

EXCLUSION_CASCADE_SQL = f"""
WITH {CURRENT_CTE}, {EXTRACT_CTE},
steps AS (
  SELECT * FROM (VALUES (0, 'any'), (1, 'diabetes'), (2, 'bp'), (3, 'chol_high'), (4, 'chol_check'),
    (5, 'smoked'), (6, 'stroke'), (7, 'active'), (8, 'fruit'), (9, 'veg'), (10, 'heavy_drink'),
    (11, 'insured'), (12, 'cost_barrier'), (13, 'gen_health'), (14, 'mental_days'), (15, 'physical_days'),
    (16, 'walk'), (17, 'age_band'), (18, 'education'), (19, 'income')) t(step, variable)
),
cnt AS (SELECT excluded_at, count(*) AS k FROM stepped GROUP BY excluded_at),
tot AS (SELECT count(*) AS total FROM stepped)
SELECT step, variable, CAST(coalesce(k, 0) AS BIGINT) AS excluded,
  CAST(total - sum(coalesce(k, 0)) OVER (ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS remaining
FROM steps LEFT JOIN cnt ON steps.step = cnt.excluded_at, tot
"""

WIDE_FEATURE_BUILD_SQL = f"""
WITH {CURRENT_CTE}
SELECT record_id, CAST(CASE WHEN diabetes_code = 1 THEN 1 ELSE 0 END AS TINYINT) AS y, wave, stratum, psu,
  final_weight, bmi_x100 / 100.0 AS bmi,
  CASE WHEN diabetes_code = 9 THEN NULL ELSE diabetes_code END AS diabetes_code,
  CASE WHEN bp_code = 9 THEN NULL ELSE bp_code END AS bp_code,
  CASE WHEN chol_high_code IN (7, 9) THEN NULL ELSE chol_high_code END AS chol_high_code,
  CASE WHEN chol_check_code = 9 THEN NULL ELSE chol_check_code END AS chol_check_code,
  CASE WHEN smoked_code IN (7, 9) THEN NULL ELSE smoked_code END AS smoked_code,
  CASE WHEN stroke_code IN (7, 9) THEN NULL ELSE stroke_code END AS stroke_code,
  CASE WHEN heart_code IN (7, 9) THEN NULL ELSE heart_code END AS heart_code,
  CASE WHEN active_code = 9 THEN NULL ELSE active_code END AS active_code,
  CASE WHEN fruit_code = 9 THEN NULL ELSE fruit_code END AS fruit_code,
  CASE WHEN veg_code = 9 THEN NULL ELSE veg_code END AS veg_code,
  CASE WHEN heavy_drink_code = 9 THEN NULL ELSE heavy_drink_code END AS heavy_drink_code,
  CASE WHEN insured_code IN (7, 9) THEN NULL ELSE insured_code END AS insured_code,
  CASE WHEN cost_barrier_code IN (7, 9) THEN NULL ELSE cost_barrier_code END AS cost_barrier_code,
  CASE WHEN gen_health_code IN (7, 9) THEN NULL ELSE gen_health_code END AS gen_health_code,
  CASE WHEN mental_days = 88 THEN 0 WHEN mental_days IN (77, 99) THEN NULL ELSE mental_days END AS mental_days,
  CASE WHEN physical_days = 88 THEN 0 WHEN physical_days IN (77, 99) THEN NULL ELSE physical_days END AS physical_days,
  CASE WHEN walk_code IN (7, 9) THEN NULL ELSE walk_code END AS walk_code,
  CASE WHEN sex_code IN (7, 9) THEN NULL ELSE sex_code END AS sex_code,
  CASE WHEN age_band = 14 THEN NULL ELSE age_band END AS age_band,
  CASE WHEN education_code = 9 THEN NULL ELSE education_code END AS education_code,
  CASE WHEN income_code IN (77, 99) THEN NULL ELSE income_code END AS income_code,
  CASE WHEN race_code = 9 THEN NULL ELSE race_code END AS race_code,
  CASE WHEN screened_code IN (7, 9) THEN NULL ELSE screened_code END AS screened_code
FROM cur WHERE diabetes_code IN (1, 2, 3)
"""

CORRECTIONS_RECONCILE_SQL_COLUMNS = [f.name for f in RESPONSES_SCHEMA.fields if f.name not in RECONCILE_SKIP]

CORRECTIONS_RECONCILE_SQL = """
WITH d AS (SELECT DISTINCT ON (record_id, revision) * FROM responses),
pr AS (SELECT * FROM (SELECT * FROM d WHERE revision = 0) o JOIN (SELECT * FROM d WHERE revision = 1) n
       USING (record_id))
""" + " UNION ALL ".join(
    [f"""SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS pairs,
  CAST(count(*) FILTER (WHERE o.{c} IS NOT DISTINCT FROM n.{c}) AS BIGINT) AS equal,
  count(*) FILTER (WHERE o.{c} IS NOT DISTINCT FROM n.{c}) / nullif(count(*), 0) AS share
  FROM (SELECT * FROM d WHERE revision = 0) o JOIN (SELECT * FROM d WHERE revision = 1) n USING (record_id)"""
     for c in CORRECTIONS_RECONCILE_SQL_COLUMNS if c != "record_id"]
    + ["""SELECT 'record_id' AS "column", CAST(count(*) AS BIGINT), CAST(count(*) AS BIGINT), 1.0 * count(*) / nullif(count(*), 0)
  FROM (SELECT * FROM d WHERE revision = 0) o JOIN (SELECT * FROM d WHERE revision = 1) n USING (record_id)""",
       """SELECT '__row__', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE """
       + " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in CORRECTIONS_RECONCILE_SQL_COLUMNS if c != "record_id")
       + """) AS BIGINT), count(*) FILTER (WHERE """
       + " AND ".join(f"o.{c} IS NOT DISTINCT FROM n.{c}" for c in CORRECTIONS_RECONCILE_SQL_COLUMNS if c != "record_id")
       + """) / nullif(count(*), 0)
  FROM (SELECT * FROM d WHERE revision = 0) o JOIN (SELECT * FROM d WHERE revision = 1) n USING (record_id)"""])

MISSINGNESS_PROFILE_SQL = f"""
WITH w AS ({WIDE_FEATURE_BUILD_SQL}),
per AS (
""" + " UNION ALL ".join(
    f"""  SELECT '{c}' AS "column", CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS missing,
    count(*) FILTER (WHERE {c} IS NULL) / count(*) AS share FROM w"""
    for c in WIDE_FEATURES) + """
)
SELECT "column", rows, missing, share, share > 0.15 AS over FROM per
UNION ALL
SELECT '__mean__', NULL, NULL, avg(share), NULL FROM per
"""

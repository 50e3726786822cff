"""Explicit schemas of the survey tables and readers that apply them.

Reading with a declared schema keeps types stable across deliveries (no
inference) and lets Parquet prune columns and push filters to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe.session import prepare

_S = T.ShortType()
_I = T.IntegerType()
_L = T.LongType()
_D = T.DoubleType()
_STR = T.StringType()
_TS = T.TimestampType()


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The 22 answer columns of an interview, in questionnaire order.
ANSWER_COLUMNS = [
    "diabetes_code", "bp_code", "chol_high_code", "chol_check_code", "bmi_x100",
    "smoked_code", "stroke_code", "heart_code", "active_code", "fruit_code", "veg_code",
    "heavy_drink_code", "insured_code", "cost_barrier_code", "gen_health_code",
    "mental_days", "physical_days", "walk_code", "sex_code", "age_band",
    "education_code", "income_code",
]

RESPONSES_SCHEMA = _struct([
    ("record_id", _L), ("revision", _S), ("wave", _I), ("state_code", _I),
    ("stratum", _L), ("psu", _L), ("final_weight", _D),
    ("interview_ts", _TS), ("received_ts", _TS),
    ("diabetes_code", _S), ("bp_code", _S), ("chol_high_code", _S), ("chol_check_code", _S),
    ("bmi_x100", _I), ("smoked_code", _S), ("stroke_code", _S), ("heart_code", _S),
    ("active_code", _S), ("fruit_code", _S), ("veg_code", _S), ("heavy_drink_code", _S),
    ("insured_code", _S), ("cost_barrier_code", _S), ("gen_health_code", _S),
    ("mental_days", _S), ("physical_days", _S), ("walk_code", _S), ("sex_code", _S),
    ("age_band", _S), ("education_code", _S), ("income_code", _S), ("race_code", _S),
    ("screened_code", _S), ("batch_file", _STR), ("interviewer_note", _STR),
])

PAGE_TOKENS_SCHEMA = _struct([
    ("doc_name", _STR), ("page", _I), ("x", _D), ("y", _D), ("token", _STR),
])

ABROAD_SCHEMA = _struct([
    ("interview_id", _L), ("city_code", _I), ("survey_year", _I), ("sample_weight", _D),
    ("interview_ts", _TS), ("age_years", _I), ("sex", _STR), ("height_cm", _D),
    ("weight_kg", _D), ("diabetes_answer", _S), ("pregnancy_only", _S), ("bp_answer", _S),
    ("health_rating", _S), ("smoker_answer", _S), ("private_plan", _S), ("school_years", _S),
])

JURISDICTIONS_SCHEMA = _struct([
    ("state_code", _I), ("state_name", _STR), ("region", _STR),
    ("expansion_year", _I), ("adult_population", _L),
])

MARGIN_TARGETS_SCHEMA = _struct([
    ("wave", _I), ("variable", _STR), ("level", _I), ("share", _D),
])

MODEL_TERMS_SCHEMA = _struct([
    ("model_id", _L), ("model_version", _STR), ("term", _STR),
    ("vars", T.ArrayType(_STR)), ("cuts", T.ArrayType(T.ArrayType(_D))),
    ("shape", T.ArrayType(_I)), ("scores", T.ArrayType(_D)), ("intercept", _D),
])

SCHEMAS = {
    "responses": RESPONSES_SCHEMA,
    "page_tokens": PAGE_TOKENS_SCHEMA,
    "abroad_interviews": ABROAD_SCHEMA,
    "jurisdictions": JURISDICTIONS_SCHEMA,
    "margin_targets": MARGIN_TARGETS_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` (a folder of ``<name>.parquet``) with its declared schema."""
    prepare(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))

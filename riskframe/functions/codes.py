"""Answer-code recodes, discard rules and nonresponse masking as column expressions.

All rules are data (dicts and lists below) compiled into one ``CASE`` per
column.  Each recode reads the raw code, so recoded values never chain.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Analysis column -> (raw column, {raw code: analysis value}).  ``None`` as
# the map means the raw value is kept when it lies in the column's valid range.
YES1_NO2 = {1: 1, 2: 0}
RECODES = {
    "diabetes": ("diabetes_code", {1: 2, 4: 1, 2: 0, 3: 0}),
    "bp": ("bp_code", {1: 0, 2: 1}),
    "chol_high": ("chol_high_code", YES1_NO2),
    "chol_check": ("chol_check_code", {1: 1, 2: 0, 3: 0}),
    "bmi": ("bmi_x100", None),
    "smoked": ("smoked_code", YES1_NO2),
    "stroke": ("stroke_code", YES1_NO2),
    "heart": ("heart_code", YES1_NO2),
    "active": ("active_code", YES1_NO2),
    "fruit": ("fruit_code", YES1_NO2),
    "veg": ("veg_code", YES1_NO2),
    "heavy_drink": ("heavy_drink_code", {1: 0, 2: 1}),
    "insured": ("insured_code", YES1_NO2),
    "cost_barrier": ("cost_barrier_code", YES1_NO2),
    "gen_health": ("gen_health_code", None),
    "mental_days": ("mental_days", None),
    "physical_days": ("physical_days", None),
    "walk": ("walk_code", YES1_NO2),
    "sex": ("sex_code", YES1_NO2),
    "age_band": ("age_band", None),
    "education": ("education_code", None),
    "income": ("income_code", None),
}

ANALYSIS_COLUMNS = list(RECODES)
FEATURE_COLUMNS = [c for c in ANALYSIS_COLUMNS if c != "diabetes"]

# Valid ranges of the columns kept as they are (inclusive).
KEEP_RANGES = {
    "gen_health": (1, 5),
    "mental_days": (0, 30),
    "physical_days": (0, 30),
    "age_band": (1, 13),
    "education": (1, 6),
    "income": (1, 8),
}

# Discard rules, in the order they are applied: (analysis column, raw codes).
DISCARD_RULES = [
    ("diabetes", [7, 9]),
    ("bp", [9]),
    ("chol_high", [7, 9]),
    ("chol_check", [9]),
    ("smoked", [7, 9]),
    ("stroke", [7, 9]),
    ("active", [9]),
    ("fruit", [9]),
    ("veg", [9]),
    ("heavy_drink", [9]),
    ("insured", [7, 9]),
    ("cost_barrier", [7, 9]),
    ("gen_health", [7, 9]),
    ("mental_days", [77, 99]),
    ("physical_days", [77, 99]),
    ("walk", [7, 9]),
    ("age_band", [14]),
    ("education", [9]),
    ("income", [77, 99]),
]

# Day counts use 88 for "none".
DAY_COLUMNS = ("mental_days", "physical_days")


def _in(col: Column, codes) -> Column:
    return F.coalesce(col.isin(list(codes)), F.lit(False))


def recode_sql(name: str) -> str:
    """SQL text of :func:`recode` (one expression, parsed once on the JVM side)."""
    raw_name, mapping = RECODES[name]
    if name == "bmi":
        # Round half to even on the exact decimal value of bmi_x100 / 100.
        return f"CAST(bround(CAST({raw_name} AS DECIMAL(12,2)) / 100, 0) AS INT)"
    if mapping is not None:
        whens = " ".join(f"WHEN {raw_name} = {code} THEN {value}" for code, value in mapping.items())
        return f"CAST(CASE {whens} END AS INT)"
    lo, hi = KEEP_RANGES[name]
    value = f"CAST({raw_name} AS INT)"
    if name in DAY_COLUMNS:
        value = f"CASE WHEN {raw_name} = 88 THEN 0 ELSE CAST({raw_name} AS INT) END"
    return f"CAST(CASE WHEN ({value}) BETWEEN {lo} AND {hi} THEN ({value}) END AS INT)"


def recode(name: str) -> Column:
    """The analysis value of ``name`` read from its raw column; invalid codes give null."""
    return F.expr(recode_sql(name)).alias(name)


def recoded_columns() -> list[Column]:
    return [recode(name) for name in ANALYSIS_COLUMNS]


def any_raw_null() -> Column:
    """True when any of the 22 raw answer columns is null (discard step 0)."""
    expr = F.lit(False)
    for name in ANALYSIS_COLUMNS:
        expr = expr | F.col(RECODES[name][0]).isNull()
    return expr


def exclusion_step() -> Column:
    """The first failing discard step of a record (0 = a null answer), null if kept."""
    nulls = " OR ".join(f"{RECODES[n][0]} IS NULL" for n in ANALYSIS_COLUMNS)
    whens = " ".join(f"WHEN {RECODES[n][0]} IN ({', '.join(str(c) for c in codes)}) THEN {step}"
                     for step, (n, codes) in enumerate(DISCARD_RULES, start=1))
    return F.expr(f"CAST(CASE WHEN {nulls} THEN 0 {whens} END AS INT)")


def step_names() -> list[tuple[int, str]]:
    return [(0, "any")] + [(i, name) for i, (name, _) in enumerate(DISCARD_RULES, start=1)]


# Per-column nonresponse masks of the wide modelling table.  Valid codes are
# never masked: income band 7 and age bands 7 and 9 stay.
WIDE_ANSWER_COLUMNS = [
    "diabetes_code", "bp_code", "chol_high_code", "chol_check_code", "smoked_code",
    "stroke_code", "heart_code", "active_code", "fruit_code", "veg_code", "heavy_drink_code",
    "insured_code", "cost_barrier_code", "gen_health_code", "mental_days", "physical_days",
    "walk_code", "sex_code", "age_band", "education_code", "income_code", "race_code",
    "screened_code",
]
WIDE_MASKS = {
    "mental_days": [77, 99],
    "physical_days": [77, 99],
    "income_code": [77, 99],
    "age_band": [14],
    "education_code": [9],
    "race_code": [9],
    "diabetes_code": [9],
    "bp_code": [9],
    "active_code": [9],
    "fruit_code": [9],
    "veg_code": [9],
    "heavy_drink_code": [9],
    "chol_check_code": [9],
}
DEFAULT_MASK = [7, 9]  # every other 1/2 answer


def masked(name: str) -> Column:
    raw = F.col(name)
    codes = WIDE_MASKS.get(name, DEFAULT_MASK)
    value = F.when(_in(raw, codes), F.lit(None)).otherwise(raw)
    if name in DAY_COLUMNS:
        value = F.when(raw == 88, F.lit(0)).otherwise(value)
    return value.cast("smallint").alias(name)


def binary_outcome(code_col: str = "diabetes_code", positive=(1,), negative=(2, 3)) -> Column:
    """1 for a positive code, 0 for a negative one, null otherwise."""
    raw = F.col(code_col)
    return (F.when(raw.isin(list(positive)), F.lit(1))
            .when(raw.isin(list(negative)), F.lit(0))
            .otherwise(F.lit(None)).cast("int"))


def three_class(code_col: str = "diabetes_code") -> Column:
    """0 no diabetes (2, 3), 1 pre-diabetes (4), 2 diabetes (1), else null."""
    raw = F.col(code_col)
    return (F.when(raw.isin(2, 3), F.lit(0)).when(raw == 4, F.lit(1))
            .when(raw == 1, F.lit(2)).otherwise(F.lit(None)).cast("int"))


def bmi_value(col: str = "bmi_x100") -> Column:
    """BMI as a double from its hundredths code."""
    return (F.col(col).cast("double") / F.lit(100.0))

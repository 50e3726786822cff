"""Survey transport files turned into interview rows, with the files that can't be used and why."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources.tables import RESPONSES_SCHEMA, read_table
from riskframe.sources.transport import observations, with_layout, with_missing_columns

ANSWERS = {"RECNO": "record_id", "WEIGHT": "final_weight", "DIABETE": "diabetes_code", "HIBP": "bp_code", "BMI": "bmi_x100",
           "HEALTH": "gen_health_code", "SEX": "sex_code", "AGEG": "age_band", "INCOME": "income_code"}
TEXTS = {"INTDATE": "interview_date"}


def _checked(spark: SparkSession, root: str) -> DataFrame:
    return with_missing_columns(with_layout(read_table(spark, root, "survey_files")), [*ANSWERS, *TEXTS])


def _interviews(files: DataFrame) -> DataFrame:
    rows = observations(files, ANSWERS, TEXTS, ["wave", "file_name"])
    types = {f.name: f.dataType for f in RESPONSES_SCHEMA.fields}
    return rows.select("wave", "file_name", F.col("record_id").cast("long").alias("record_id"),
                       F.try_to_date("interview_date", "MMddyyyy").alias("interview_date"),
                       *[F.col(c).cast(types[c]).alias(c) for c in ANSWERS.values() if c != "record_id"])


def survey_file_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The interviews of all transport files that have every required column."""
    return _interviews(_checked(spark, root))


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """The transport files that give no interviews, each with its ``problem``."""
    return _checked(spark, root).where("problem is not null").select("wave", "file_name", "problem")


def write_survey_files(spark: SparkSession, root: str, out_dir: str, strict: bool = False) -> None:
    """Write ``interviews`` (Parquet by wave) and ``rejected`` to a new folder.

    With ``strict``, one unusable file stops the job before interviews are written.
    """
    rejected_files(spark, root).write.parquet(f"{out_dir}/rejected")
    first = spark.read.parquet(f"{out_dir}/rejected").orderBy("file_name").first()
    if strict and first:
        raise ValueError(f"{first.file_name}: {first.problem}")
    survey_file_ingest(spark, root).write.partitionBy("wave").parquet(f"{out_dir}/interviews")

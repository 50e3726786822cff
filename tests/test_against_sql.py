"""Each analysis that has an SQL statement of its result must return the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from tests.conftest import check_against_sql, data_dir

CASES = [
    ("extract", "current_records_upsert", ["record_id"]),
    ("extract", "recode_keep_all", ["record_id"]),
    ("extract", "survey_extract_rebuild", ["record_id"]),
    ("extract", "exclusion_cascade", ["step"]),
    ("extract", "wide_feature_build", ["record_id"]),
    ("extract", "missingness_profile", ["column"]),
    ("extract", "corrections_reconcile", ["column"]),
    ("estimates", "kish_design", ["wave"]),
    ("estimates", "paired_prevalence", ["wave", "class"]),
    ("estimates", "prevalence_by_band", ["wave", "band"]),
    ("estimates", "weighted_means", ["wave", "y"]),
    ("estimates", "taylor_se", ["wave"]),
    ("estimates", "state_prevalence_estimates", ["wave", "state_code"]),
    ("estimates", "bias_decomposition", ["wave"]),
    ("estimates", "cohort_profile", ["variable"]),
    ("estimates", "direct_standardization", ["state_code"]),
    ("estimates", "median_of_jurisdictions", ["wave"]),
    ("estimates", "selection_diagnostics", ["x_missing", "level"]),
    ("estimates", "label_shift", ["wave"]),
    ("estimates", "covariate_shift", ["variable"]),
    ("estimates", "policy_panel", ["state_code", "wave", "stratum"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,key", CASES, ids=[c[1] for c in CASES])
def test_query_matches_sql(spark, folder, module, name, key):
    root = os.path.join(data_dir(), folder)
    mod = importlib.import_module(f"riskframe.plans.{module}")
    df = getattr(mod, name)(spark, root)
    check_against_sql(df, root, getattr(mod, name.upper() + "_SQL"), key, tol=1e-8)


EVAL_CASES = [
    ("roc_auc", ["wave"]),
    ("average_precision", ["wave"]),
    ("recall_at_specificity", ["spec"]),
    ("calibration_curve", ["bin"]),
    ("metric_panel", ["wave"]),
    ("conformal_coverage", ["alpha"]),
    ("threshold_for_recall", ["target"]),
    ("high_risk_class_mix", ["tested", "class"]),
    ("net_benefit", ["t"]),
    ("nns_by_band", ["band", "price"]),
    ("coverage_curve", ["target", "price"]),
    ("group_metrics", ["attribute", "grp"]),
    ("disparity_summary", ["attribute"]),
    ("corrected_fairness", ["attribute", "grp"]),
    ("group_gain_audit", ["grp"]),
    ("label_frequency", ["q"]),
    ("prevalence_sensitivity", ["c"]),
    ("hidden_positive_weights", ["record_id"]),
    ("hidden_positive_profile", ["cohort", "variable"]),
    ("rule_score", ["record_id"]),
    ("overlap_lift", ["n"]),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,key", EVAL_CASES, ids=[c[0] for c in EVAL_CASES])
def test_evaluation_matches_sql(spark, folder, name, key):
    root = os.path.join(data_dir(), folder)
    mod = importlib.import_module("riskframe.plans.evaluation")
    df = getattr(mod, name)(spark, root)
    check_against_sql(df, root, getattr(mod, name.upper() + "_SQL"), key, tol=1e-8)

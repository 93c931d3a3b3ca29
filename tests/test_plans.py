"""Plan shape: built-in expressions only, and no single-task global windows."""

import pytest

from churnlens.operators.common import latest_per_key
from churnlens.plans import jobs
from churnlens.plans.layers import load_silver

# Jobs that must stay inside the JVM (no Python evaluation nodes in their plans).
JVM_ONLY = [
    "conform_customers",
    "latest_customer_snapshot",
    "billing_upsert",
    "dedupe_promotions",
    "lifecycle_states",
    "customer_features",
    "kaplan_meier_curves",
    "survival_milestones",
    "empirical_survival_steps",
    "kpi_summary",
    "cohort_tenure_matrix",
    "tier_survival_grid",
    "quality_checkpoint",
    "digest_contract_audit",
    "zscore_anomalies",
    "layer_health",
    "sla_items",
    "mrr_movements",
    "hard_churn",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_empirical_steps_have_no_unpartitioned_customer_window(spark, sf0001):
    df = jobs.empirical_survival_steps(spark, sf0001)
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    # Customers are ordered within stored range partitions; other windows run over one row per partition.
    over_rows = [line for line in plan.splitlines() if "Window [" in line and "duration_months" in line]
    assert over_rows and all("[_part#" in line for line in over_rows)


def _scans(df):
    return [line for line in _plan(df).splitlines() if "FileScan parquet" in line]


def test_scans_are_pruned(spark, sf0001):
    # Survival never needs billing: the left join on a per-customer rollup is removed entirely.
    assert not [s for s in _scans(jobs.survival_milestones(spark, sf0001)) if "invoices.parquet" in s]
    scans = _scans(jobs.approx_distinct_invoicing_customers(spark, sf0001))
    assert len(scans) == 1 and "payment_status" not in scans[0] and "invoice_amount" not in scans[0]
    scans = _scans(jobs.check_invoice_math(spark, sf0001))
    assert len(scans) == 1 and "customer_id" not in scans[0]


def test_picks_of_numbered_ids_sort_by_a_hash_first(spark, sf0001):
    silver = load_silver(spark, sf0001)
    for picked in (silver.billing_current, silver.billing_for_rollup, silver.promotions_resolved):
        sorts = [line.partition("Sort [")[2] for line in _plan(picked).splitlines() if " Sort [" in line]
        # Spark's name for a computed grouping key.
        assert sorts and all(s.startswith("_groupingexpression#") for s in sorts)


def test_a_hash_before_the_keys_changes_no_pick(spark):
    rows = [("a1", 1, "x", None), ("a1", 2, None, 5), ("a1", 2, "y", 4), ("a2", None, "z", 1), (None, 3, "v", 1), (None, 3, "w", None)]
    df = spark.createDataFrame(rows, "id string, at int, text string, n int").select("text", "id", "n", "at")
    expected = {("y", "a1", 4, 2), ("z", "a2", 1, None), ("w", None, None, 3)}
    for alike in (False, True):
        picked = latest_per_key(df, ["id"], ["at"], alike)
        assert picked.columns == df.columns and {tuple(r) for r in picked.collect()} == expected

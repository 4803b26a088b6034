"""Every deterministic plan against its reference SQL, on the small tables and on the odd tables."""

import os

import pytest

from lapse import jobs
from lapse import model_jobs as mj
from lapse.operators import prepare_sql as PS
from lapse.operators.correlation import correlated_pairs_sql
from lapse.plans import purchases_sql as P
from lapse.plans import snapshot_sql as S
from lapse.plans import trends_sql as TS
from lapse.plans.feature_table import NUMERIC_FEATURES
from lapse.streaming import streams_sql as SS
from tests.oracle import assert_same_rows, duck

CASES = {
    "snapshot_clock": (jobs.snapshot_clock, S.SNAPSHOT_CLOCK_SQL),
    "eligible_customers": (jobs.eligible_customers, S.ELIGIBLE_CUSTOMERS_SQL),
    "churn_cohort": (jobs.churn_cohort, S.CHURN_COHORT_SQL),
    "horizon_orders": (jobs.horizon_orders, S.HORIZON_ORDERS_SQL),
    "churn_labels": (jobs.churn_labels, S.CHURN_LABELS_SQL),
    "rfm_snapshot": (jobs.rfm_snapshot, S.RFM_SNAPSHOT_SQL),
    "class_balance": (jobs.class_balance, S.CLASS_BALANCE_SQL),
    "churn_rate_by_segment": (jobs.churn_rate_by_segment, S.CHURN_RATE_BY_SEGMENT_SQL),
    "signup_cohort_churn": (jobs.signup_cohort_churn, S.SIGNUP_COHORT_CHURN_SQL),
    "activity_trend": (jobs.activity_trend, TS.ACTIVITY_TREND_SQL),
    "decayed_activity": (jobs.decayed_activity, TS.DECAYED_ACTIVITY_SQL),
    "engagement_consistency": (jobs.engagement_consistency, TS.ENGAGEMENT_CONSISTENCY_SQL),
    "churn_cycles": (jobs.churn_cycles, P.CHURN_CYCLES_SQL),
    "repeat_purchase_cohorts": (jobs.repeat_purchase_cohorts, P.REPEAT_PURCHASE_COHORTS_SQL),
    "cart_intent": (jobs.cart_intent, P.CART_INTENT_SQL),
    "missing_indicators": (mj.missing_indicators, PS.MISSING_INDICATORS_SQL),
    "impute_features": (mj.impute_features, PS.IMPUTE_FEATURES_SQL),
    "one_hot_attributes": (mj.one_hot_attributes, PS.ONE_HOT_ATTRIBUTES_SQL),
    "encode_remaining": (mj.encode_remaining, PS.ENCODE_REMAINING_SQL),
    "standardize_features": (mj.standardize_features, PS.STANDARDIZE_FEATURES_SQL),
    "select_model_columns": (mj.select_model_columns, PS.SELECT_MODEL_COLUMNS_SQL),
    "clean_feature_table": (mj.clean_feature_table, PS.CLEAN_FEATURE_TABLE_SQL),
    "balanced_weights": (mj.balanced_weights, PS.BALANCED_WEIGHTS_SQL),
    "correlated_feature_pairs": (
        mj.correlated_feature_pairs,
        PS.FEATURE_TABLE_CTE + ", ft AS (SELECT * FROM feature_table)\n" + correlated_pairs_sql(NUMERIC_FEATURES, "ft"),
    ),
    "session_event_ingest": (mj.session_event_ingest, SS.SESSION_EVENT_INGEST_SQL),
    "streaming_event_funnel": (mj.streaming_event_funnel, SS.STREAMING_EVENT_FUNNEL_SQL),
    "streaming_order_activity": (mj.streaming_order_activity, SS.STREAMING_ORDER_ACTIVITY_SQL),
    "streaming_session_activity": (mj.streaming_session_activity, SS.STREAMING_SESSION_ACTIVITY_SQL),
}


def _folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, tmp_path):
    fn, sql = CASES[name]
    for k, folder in enumerate(_folders(data_dir)):
        got = fn(spark, folder).toPandas()
        con = duck(folder)
        if "FROM features" in sql:
            path = f"{tmp_path}/{k}"
            jobs.churn_feature_table(spark, folder).write.parquet(path)
            con.sql(f"CREATE VIEW features AS SELECT * FROM '{path}/*.parquet'")
        want = con.sql(sql).df()
        assert_same_rows(got, want)

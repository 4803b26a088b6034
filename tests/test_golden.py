"""The feature table on a hand-worked example: time boundaries, NULL against zero, fills and encodings."""

import math

from lapse.operators import prepare as pr
from lapse.plans import snapshot as sn
from lapse.plans.feature_table import build_feature_table
from tests.fixtures import golden_tables, ts

EXPECTED = {
    "customer_age_days": (59, 49, 28),
    "total_orders": (3, 1, 1),
    "total_revenue": (180, 40, 0),
    "avg_order_value": (60, 40, 0),
    "coupon_usage_count": (2, 0, 1),
    "recency_days": (18, 0, 26),
    "avg_order_gap": (17.5, None, None),
    "total_sessions": (2, 1, None),
    "avg_session_duration": (600, 1200, None),
    "recency_session": (1, 0, None),
    "product_views": (2, 0, None),
    "add_to_cart": (1, 0, None),
    "checkouts": (1, 0, None),
    "unique_products_viewed": (2, 0, None),
    "search_count": (0, 1, None),
    "view_to_cart_rate": (0.5, None, None),
    "cart_to_checkout_rate": (1, None, None),
    "product_variety": (3, 1, None),
    "total_items_purchased": (7, 1, None),
    "category_diversity": (2, None, None),
    "brand_diversity": (1, None, None),
    "failed_payments": (1, 0, 0),
    "payment_failure_rate": (0.25, 0, 0),
    "total_refunds": (45, None, 5),
    "returned_orders": (2, None, 1),
    "return_order_rate": (2 / 3, None, 1),
    "refund_rate": (0.25, None, None),
    "has_return_history": (1, 0, 1),
    "device_types_used": (2, 0, 0),
    "churn_label": (0, 1, 0),
}


def _table(spark):
    tables = golden_tables(spark)
    clock = sn.load_clock(tables)
    return tables, clock, build_feature_table(tables, clock)


def test_clock(spark):
    tables, clock, _ = _table(spark)
    assert clock.cutoff == ts("2024-02-29 00:00:00")
    assert clock.horizon == ts("2024-04-14 00:00:00")
    assert clock.labels_observed


def test_expected_features(spark):
    _, _, ft = _table(spark)
    rows = {r["customer_id"]: r.asDict() for r in ft.collect()}
    assert sorted(rows) == [1, 2, 3]  # 4 never paid, 5 signed up after T
    for col, values in EXPECTED.items():
        for cid, want in zip((1, 2, 3), values):
            got = rows[cid][col]
            if want is None:
                assert got is None, (col, cid, got)
            else:
                assert got is not None and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9), (col, cid, got)
    assert rows[1]["acquisition_channel"] == "organic" and rows[3]["is_email_verified"] is False


def test_fill_values_and_encodings(spark):
    _, _, ft = _table(spark)
    prep = pr.fit_preparation(ft)
    assert prep.fill_values["recency_session"] == 1
    assert prep.fill_values["avg_session_duration"] == 900
    assert prep.fill_values["avg_order_gap"] == 17.5
    assert prep.levels == {"acquisition_channel": ["organic", "referral"], "country": ["US"]}
    onehot = {(r["customer_id"], r["feature"]): r["value"] for r in pr.one_hot_attributes(ft).collect()}
    assert onehot[(1, "acquisition_channel_organic")] == 1 and onehot[(2, "country_US")] == 0
    filled = {r["customer_id"]: r for r in pr.impute_features(ft).collect()}
    assert filled[3]["avg_session_duration"] == 900 and filled[3]["recency_session"] == 1
    assert filled[2]["avg_order_gap"] == 17.5


def test_window_edges(spark):
    """Dropping orders 202 and 402 keeps T and the labels; also moving 105 a day earlier makes labels NULL."""
    from pyspark.sql import functions as F

    tables = golden_tables(spark)
    orders = tables.orders.where(~F.col("order_id").isin(202, 402))
    tables.frames["shop_orders"] = orders
    tables._cache.pop("shop_orders", None)
    clock = sn.load_clock(tables)
    labels = {r[0]: r[1] for r in build_feature_table(tables, clock).select("customer_id", "churn_label").collect()}
    assert clock.cutoff == ts("2024-02-29 00:00:00") and labels == {1: 0, 2: 1, 3: 0}
    moved = orders.withColumn("created_at", F.when(F.col("order_id") == 105, F.lit(ts("2024-04-13 00:00:00"))
                                                   .cast("timestamp_ntz")).otherwise(F.col("created_at")))
    tables.frames["shop_orders"] = moved
    tables._cache.pop("shop_orders", None)
    clock = sn.load_clock(tables)
    labels = [r[0] for r in build_feature_table(tables, clock).select("churn_label").collect()]
    assert clock.cutoff == ts("2024-02-29 00:00:00") and all(v is None for v in labels)


def test_history_after_cutoff_changes_only_the_label(spark):
    """Adding orders, sessions and events after T leaves every feature but the label unchanged."""
    from pyspark.sql import functions as F

    tables, clock, base = _table(spark)
    later = spark.createDataFrame(
        [(900, 3, ts("2024-03-01 00:00:00"), "paid", None, 1)], tables.orders.schema)
    tables.frames["shop_orders"] = tables.orders.unionByName(later)
    tables._cache.pop("shop_orders", None)
    again = build_feature_table(tables, clock)
    cols = [c for c in base.columns if c != "churn_label"]
    assert sorted(map(tuple, base.select(cols).collect())) == sorted(map(tuple, again.select(cols).collect()))
    assert again.where(F.col("customer_id") == 3).first()["churn_label"] == 0


def test_saved_preparation_encodes_unseen_levels_as_zeros(spark):
    """Scoring rows with an unseen country, odd spellings and NULL flags uses only the saved state."""
    from pyspark.sql import functions as F

    _, _, ft = _table(spark)
    prep = pr.fit_preparation(ft)
    again = pr.Preparation.from_json(prep.to_json())
    odd = ft.where(F.col("customer_id") == 1).select(
        *[F.lit("ZZ").alias(c) if c == "country" else
          F.lit(" organic").alias(c) if c == "acquisition_channel" else
          F.lit(None).cast("boolean").alias(c) if c in ("is_email_verified", "marketing_opt_in") else
          F.lit(None).cast(ft.schema[c].dataType).alias(c) if c == "avg_session_duration" else F.col(c)
          for c in ft.columns])
    row = pr.design_matrix(odd, again).first()
    vec = dict(zip(again.feature_names, row["features"]))
    assert vec["country_US"] == 0 and vec["acquisition_channel_organic"] == 0
    assert vec["avg_session_duration"] == 900  # the saved median, not a recomputed one
    assert vec["is_email_verified"] == 0 and vec["marketing_opt_in"] == 0
    assert len(row["features"]) == len(again.feature_names)


def test_scaling_is_saved_and_reused(spark):
    """With scaling, the saved state standardises each feature to mean 0 over the fitting rows."""
    from pyspark.sql import functions as F

    _, _, ft = _table(spark)
    prep = pr.with_scaling(ft, pr.fit_preparation(ft))
    again = pr.Preparation.from_json(prep.to_json())
    by_id = {r["customer_id"]: r["features"] for r in pr.design_matrix(ft, again).collect()}
    for j in range(len(again.feature_names)):
        col = [v[j] for v in by_id.values()]
        assert abs(sum(col) / len(col)) < 1e-9
    one = pr.design_matrix(ft.where(F.col("customer_id") == 1), again).first()["features"]
    assert one == by_id[1]

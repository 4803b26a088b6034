"""Feature preparation: missing-value indicators, gap filling, encoding, scaling, the design matrix.

Fitting (``fit_preparation``) reduces the feature table to a small state on
the driver: fill values, category levels, the boolean encodings and the
ordered feature names. Applying it (``design_matrix``) is a single projection
per row, so scoring a saved model recomputes no statistic.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.arrays import standardize_array
from lapse.operators.stats import approx_medians, column_maxima, exact_medians, means_and_deviations

# Indicator columns, in model order, and the feature each one flags.
INDICATORS = {
    "view_to_cart_rate_missing": "view_to_cart_rate",
    "cart_to_checkout_rate_missing": "cart_to_checkout_rate",
    "recency_session_missing": "recency_session",
    "avg_order_gap_missing": "avg_order_gap",
}

ZERO_FILL = [
    "view_to_cart_rate", "cart_to_checkout_rate", "payment_failure_rate", "return_order_rate", "refund_rate",
    "total_revenue", "avg_order_value", "total_sessions", "product_views", "add_to_cart", "checkouts",
    "unique_products_viewed", "search_count", "product_variety", "total_refunds",
]
MAX_FILL = ["recency_days", "recency_session"]
MEDIAN_FILL = ["customer_age_days", "avg_order_gap", "avg_session_duration"]
IMPUTED = ZERO_FILL + MAX_FILL + MEDIAN_FILL

# Feature-table columns that are not model inputs (redundant with others).
DROPPED = [
    "total_items_purchased", "category_diversity", "brand_diversity", "failed_payments",
    "returned_orders", "refund_rate", "has_return_history",
]

# Numeric model inputs, in model order.
NUMERIC_INPUTS = [
    "customer_age_days", "total_orders", "total_revenue", "avg_order_value", "coupon_usage_count",
    "recency_days", "avg_order_gap", "total_sessions", "avg_session_duration", "recency_session",
    "product_views", "add_to_cart", "checkouts", "unique_products_viewed", "search_count",
    "view_to_cart_rate", "cart_to_checkout_rate", "product_variety", "payment_failure_rate",
    "total_refunds", "return_order_rate", "device_types_used",
]
CATEGORICAL = ["acquisition_channel", "country"]
BOOLEANS = ["is_email_verified", "marketing_opt_in"]


@dataclass
class Preparation:
    """Everything needed to turn feature-table rows into model inputs, saved with a model."""

    fill_values: dict[str, float] = field(default_factory=dict)
    levels: dict[str, list[str]] = field(default_factory=dict)
    split_booleans: dict[str, bool] = field(default_factory=dict)
    feature_names: list[str] = field(default_factory=list)
    # Optional z-scaling of the whole vector (population deviation); empty means unscaled.
    scale_means: list[float] = field(default_factory=list)
    scale_sds: list[float] = field(default_factory=list)

    def to_json(self) -> str:
        return json.dumps(asdict(self), ensure_ascii=False)

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        return cls(**json.loads(text))


# ---------------------------------------------------------------- indicators and filling

def indicator_columns() -> list[Column]:
    return [F.col(src).isNull().cast("int").alias(name) for name, src in INDICATORS.items()]


def missing_indicators(features: DataFrame) -> DataFrame:
    """Per row, which of the four gap-prone features is NULL before filling (never NULL itself)."""
    return features.select("customer_id", *indicator_columns())


def fill_values(features: DataFrame, exact: bool = True) -> dict[str, float]:
    """Fill value per imputed column: 0, the column maximum, or the (exact or approximate) median.

    A column with no non-NULL value fills with 0.
    """
    values = {c: 0.0 for c in ZERO_FILL}
    values.update({c: (v if v is not None else 0.0) for c, v in column_maxima(features, MAX_FILL).items()})
    medians = exact_medians(features, MEDIAN_FILL) if exact else approx_medians(features, MEDIAN_FILL)
    values.update({c: (v if v is not None else 0.0) for c, v in medians.items()})
    return values


def filled(col: str, values: dict[str, float]) -> Column:
    return F.coalesce(F.col(col).cast("double"), F.lit(float(values[col]))).alias(col)


def impute_features(features: DataFrame, values: dict[str, float] | None = None) -> DataFrame:
    """Fill the gaps of the 20 imputed columns; all outputs are doubles and never NULL."""
    values = values if values is not None else fill_values(features)
    return features.select("customer_id", *[filled(c, values) for c in IMPUTED])


def approx_median_impute(features: DataFrame) -> DataFrame:
    """Fill age, order gap and session duration with a sketch median, for very large cohorts."""
    med = approx_medians(features, MEDIAN_FILL)
    values = {c: (v if v is not None else 0.0) for c, v in med.items()}
    return features.select("customer_id", *[filled(c, values) for c in MEDIAN_FILL])


# ---------------------------------------------------------------- column selection

def model_columns(feature_columns: list[str]) -> list[str]:
    """The 28 kept feature-table columns in table order (the indicators are appended after)."""
    return [c for c in feature_columns if c not in DROPPED]


def select_model_columns(features: DataFrame) -> DataFrame:
    """The 32 model columns: the feature table less seven redundant ones, plus the four indicators."""
    return features.select(*model_columns(features.columns), *indicator_columns())


def clean_feature_table(features: DataFrame, values: dict[str, float] | None = None) -> DataFrame:
    """The 32 model columns with indicators taken before filling and gaps filled as doubles."""
    values = values if values is not None else fill_values(features)
    cols = []
    for c in model_columns(features.columns):
        cols.append(filled(c, values) if c in values else F.col(c))
    return features.select(*cols, *indicator_columns())


# ---------------------------------------------------------------- encodings

def category_levels(features: DataFrame, col: str) -> list[str]:
    """Distinct non-NULL values as stored, in code-point order (a vocabulary, not the rows)."""
    return sorted(r[0] for r in features.select(col).where(F.col(col).isNotNull()).distinct().collect())


def one_hot_plan(features: DataFrame) -> dict[str, list[str]]:
    """Kept levels per categorical column: all but the first in code-point order."""
    return {c: category_levels(features, c)[1:] for c in CATEGORICAL}


def one_hot_columns(levels: dict[str, list[str]]) -> list[Column]:
    """0/1 per kept level (unnamed expressions); NULL and unseen values give 0 everywhere."""
    return [F.coalesce((F.col(c) == F.lit(level)).cast("int"), F.lit(0))
            for c in CATEGORICAL for level in levels.get(c, [])]


def boolean_plan(features: DataFrame) -> dict[str, bool]:
    """Whether each boolean attribute has a gap in these rows (then it is split in two)."""
    row = features.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in BOOLEANS]).first()
    return {c: row[c] > 0 for c in BOOLEANS}


def _boolean_named(split: dict[str, bool]) -> list[tuple[str, Column]]:
    named = []
    for c in BOOLEANS:
        if split.get(c):
            named.append((f"{c}_False", F.coalesce((~F.col(c)).cast("int"), F.lit(0))))
            named.append((f"{c}_True", F.coalesce(F.col(c).cast("int"), F.lit(0))))
        else:
            named.append((c, F.coalesce(F.col(c).cast("int"), F.lit(0))))
    return named


def boolean_columns(split: dict[str, bool]) -> list[Column]:
    return [expr for _, expr in _boolean_named(split)]


def _long(df: DataFrame, names: list[str], value_type: str) -> DataFrame:
    """Unpivot the named columns to (customer_id, feature, value)."""
    if not names:
        return df.select("customer_id", F.lit(None).cast("string").alias("feature"),
                         F.lit(None).cast(value_type).alias("value")).where(F.lit(False))
    return df.select("customer_id", *names).unpivot(
        "customer_id", names, "feature", "value"
    ).select("customer_id", "feature", F.col("value").cast(value_type))


def _long_from(features: DataFrame, named: list[Column]) -> DataFrame:
    """(customer_id, feature, value) rows straight from named expressions.

    Level names are kept as data, never as column names, because Spark
    resolves column names case-insensitively ('EMAIL' and 'email' would clash).
    """
    cells = [F.struct(F.lit(name).alias("feature"), expr.cast("int").alias("value"))
             for name, expr in named]
    if not cells:
        return features.sparkSession.createDataFrame([], "customer_id bigint, feature string, value int")
    return features.select("customer_id", F.explode(F.array(*cells)).alias("_c")).select(
        "customer_id", "_c.feature", "_c.value")


def one_hot_attributes(features: DataFrame, levels: dict[str, list[str]] | None = None) -> DataFrame:
    levels = levels if levels is not None else one_hot_plan(features)
    return _long_from(features, [(f"{c}_{lv}", F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0)))
                                 for c in CATEGORICAL for lv in levels.get(c, [])])


def encode_remaining(features: DataFrame, split: dict[str, bool] | None = None) -> DataFrame:
    split = split if split is not None else boolean_plan(features)
    return _long_from(features, _boolean_named(split))


def standardize_features(features: DataFrame, values: dict[str, float] | None = None) -> DataFrame:
    """Z-scores (population deviation) of the 20 filled columns; constant columns give 0."""
    imputed = impute_features(features, values)
    means, sds = means_and_deviations(imputed, IMPUTED)
    cols = [
        (F.lit(0.0) if sd == 0 else (F.col(c) - F.lit(m)) / F.lit(sd)).alias(c)
        for c, m, sd in zip(IMPUTED, means, sds)
    ]
    return _long(imputed.select("customer_id", *cols), IMPUTED, "double")


# ---------------------------------------------------------------- design matrix

def fit_preparation(features: DataFrame, exact_median: bool = True) -> Preparation:
    """Fit fill values, category levels and boolean encodings on ``features`` (usually training rows)."""
    values = fill_values(features, exact=exact_median)
    levels = one_hot_plan(features)
    split = boolean_plan(features)
    names = list(NUMERIC_INPUTS) + list(INDICATORS)
    for c in BOOLEANS:
        names += [f"{c}_False", f"{c}_True"] if split[c] else [c]
    for c in CATEGORICAL:
        names += [f"{c}_{lv}" for lv in levels[c]]
    return Preparation(values, levels, split, names)


def feature_vector(prep: Preparation) -> Column:
    """The model input array, in ``prep.feature_names`` order."""
    parts: list[Column] = []
    for c in NUMERIC_INPUTS:
        parts.append(F.coalesce(F.col(c).cast("double"), F.lit(float(prep.fill_values[c])))
                     if c in prep.fill_values else F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
    parts += [F.col(src).isNull().cast("double") for src in INDICATORS.values()]
    parts += [c.cast("double") for c in boolean_columns(prep.split_booleans)]
    parts += [c.cast("double") for c in one_hot_columns(prep.levels)]
    return F.array(*parts)


def design_matrix(features: DataFrame, prep: Preparation) -> DataFrame:
    """(customer_id, features array<double>, churn_label) with the label kept, NULL included."""
    vector = feature_vector(prep)
    if prep.scale_means:
        vector = standardize_array(vector, prep.scale_means, prep.scale_sds)
    return features.select("customer_id", vector.alias("features"), "churn_label")


def with_scaling(features: DataFrame, prep: Preparation) -> Preparation:
    """A copy of ``prep`` that also standardises every feature with means and deviations of ``features``."""
    unscaled = Preparation(prep.fill_values, prep.levels, prep.split_booleans, prep.feature_names)
    rows = design_matrix(features, unscaled)
    dim = len(prep.feature_names)
    means, sds = means_and_deviations(rows.select(*[F.col("features")[i].alias(f"_e{i}") for i in range(dim)]),
                                      [f"_e{i}" for i in range(dim)])
    return Preparation(prep.fill_values, prep.levels, prep.split_booleans, prep.feature_names, means, sds)

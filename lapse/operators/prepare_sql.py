"""Reference SQL (DuckDB dialect) for the preparation operators, over the feature table as the view ``features``."""

from lapse.operators.prepare import DROPPED, IMPUTED, INDICATORS, MAX_FILL, MEDIAN_FILL, ZERO_FILL
from lapse.plans.feature_table import FEATURE_COLUMNS

FEATURE_TABLE_CTE = "WITH feature_table AS (SELECT * FROM features)"

_INDICATOR_SELECT = ", ".join(f"({src} IS NULL)::INTEGER AS {name}" for name, src in INDICATORS.items())

FILL_CTE = FEATURE_TABLE_CTE + ",\nfill AS (SELECT " + ", ".join(
    [f"coalesce(max({c})::DOUBLE, 0) AS {c}" for c in MAX_FILL]
    + [f"coalesce(median({c}::DOUBLE), 0) AS {c}" for c in MEDIAN_FILL]
) + " FROM feature_table)"


def _filled(c: str) -> str:
    if c in ZERO_FILL:
        return f"coalesce(f.{c}::DOUBLE, 0) AS {c}"
    return f"coalesce(f.{c}::DOUBLE, fill.{c}) AS {c}"


MISSING_INDICATORS_SQL = FEATURE_TABLE_CTE + f"""
SELECT customer_id, {_INDICATOR_SELECT} FROM feature_table
"""

IMPUTE_FEATURES_SQL = FILL_CTE + "\nSELECT f.customer_id, " + ", ".join(_filled(c) for c in IMPUTED) + \
    "\nFROM feature_table f CROSS JOIN fill"

_KEPT = [c for c in FEATURE_COLUMNS if c not in DROPPED]

SELECT_MODEL_COLUMNS_SQL = FEATURE_TABLE_CTE + "\nSELECT " + ", ".join(_KEPT) + f", {_INDICATOR_SELECT}" + \
    "\nFROM feature_table"

CLEAN_FEATURE_TABLE_SQL = FILL_CTE + "\nSELECT " + ", ".join(
    _filled(c) if c in IMPUTED else f"f.{c}" for c in _KEPT
) + ", " + ", ".join(f"(f.{src} IS NULL)::INTEGER AS {name}" for name, src in INDICATORS.items()) + \
    "\nFROM feature_table f CROSS JOIN fill"

ONE_HOT_ATTRIBUTES_SQL = FEATURE_TABLE_CTE + """,
levels AS (
    SELECT 'acquisition_channel' AS col, v FROM (SELECT DISTINCT acquisition_channel AS v FROM feature_table)
    WHERE v IS NOT NULL AND v > (SELECT min(acquisition_channel) FROM feature_table)
    UNION ALL
    SELECT 'country', v FROM (SELECT DISTINCT country AS v FROM feature_table)
    WHERE v IS NOT NULL AND v > (SELECT min(country) FROM feature_table)
)
SELECT f.customer_id, l.col || '_' || l.v AS feature,
       coalesce((CASE l.col WHEN 'acquisition_channel' THEN f.acquisition_channel ELSE f.country END = l.v)::INTEGER, 0)
           AS value
FROM feature_table f CROSS JOIN levels l
"""

ENCODE_REMAINING_SQL = FEATURE_TABLE_CTE + """,
gaps AS (SELECT count(*) FILTER (WHERE is_email_verified IS NULL) AS ev,
                count(*) FILTER (WHERE marketing_opt_in IS NULL) AS mo FROM feature_table)
SELECT customer_id, 'is_email_verified' AS feature, coalesce(is_email_verified::INTEGER, 0) AS value
FROM feature_table, gaps WHERE gaps.ev = 0
UNION ALL SELECT customer_id, 'is_email_verified_False', coalesce((NOT is_email_verified)::INTEGER, 0)
FROM feature_table, gaps WHERE gaps.ev > 0
UNION ALL SELECT customer_id, 'is_email_verified_True', coalesce(is_email_verified::INTEGER, 0)
FROM feature_table, gaps WHERE gaps.ev > 0
UNION ALL SELECT customer_id, 'marketing_opt_in', coalesce(marketing_opt_in::INTEGER, 0)
FROM feature_table, gaps WHERE gaps.mo = 0
UNION ALL SELECT customer_id, 'marketing_opt_in_False', coalesce((NOT marketing_opt_in)::INTEGER, 0)
FROM feature_table, gaps WHERE gaps.mo > 0
UNION ALL SELECT customer_id, 'marketing_opt_in_True', coalesce(marketing_opt_in::INTEGER, 0)
FROM feature_table, gaps WHERE gaps.mo > 0
"""

STANDARDIZE_FEATURES_SQL = FILL_CTE + ",\nimputed AS (SELECT f.customer_id, " + ", ".join(
    _filled(c) for c in IMPUTED) + " FROM feature_table f CROSS JOIN fill),\n" + """long AS (
    UNPIVOT imputed ON """ + ", ".join(IMPUTED) + """ INTO NAME feature VALUE x
)
SELECT customer_id, feature,
       CASE WHEN stddev_pop(x) OVER (PARTITION BY feature) = 0 THEN 0.0
            ELSE (x - avg(x) OVER (PARTITION BY feature)) / stddev_pop(x) OVER (PARTITION BY feature) END AS value
FROM long
"""

BALANCED_WEIGHTS_SQL = FEATURE_TABLE_CTE + """,
lab AS (SELECT customer_id, churn_label FROM feature_table WHERE churn_label IS NOT NULL),
per AS (SELECT churn_label, count(*) AS n_label FROM lab GROUP BY churn_label)
SELECT l.customer_id, l.churn_label,
       (SELECT count(*) FROM lab) / ((SELECT count(*) FROM per) * p.n_label)::DOUBLE AS weight
FROM lab l JOIN per p USING (churn_label)
"""

"""The ten table builds agree with their reference SQL on clean and irregular data."""

import pytest
from support import assert_same_rows, data_dir

from ledgerlake.operators import model_sql
from ledgerlake.plans import builds

CASES = [
    (builds.build_silver_transactions, model_sql.SILVER_TRANSACTIONS_SQL),
    (builds.build_silver_fx_rates, model_sql.SILVER_FX_RATES_SQL),
    (builds.build_customer_map, model_sql.CUSTOMER_MAP_SQL),
    (builds.build_dim_date, model_sql.DIM_DATE_SQL),
    (builds.build_dim_txn_type, model_sql.DIM_TXN_TYPE_SQL),
    (builds.build_fact_transactions, model_sql.FACT_TRANSACTIONS_SQL),
    (builds.build_agg_daily_by_type, model_sql.AGG_DAILY_BY_TYPE_SQL),
    (builds.build_agg_daily_fraud, model_sql.AGG_DAILY_FRAUD_SQL),
    (builds.build_agg_rule_performance, model_sql.AGG_RULE_PERFORMANCE_SQL),
    (builds.build_suspicious_report, model_sql.SUSPICIOUS_REPORT_SQL),
    (builds.fx_rate_gaps, model_sql.FX_RATE_GAPS_SQL),
    (builds.build_customer_activity_daily, model_sql.CUSTOMER_ACTIVITY_DAILY_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_build_matches_reference_sql(spark, scale, job, sql):
    folder = data_dir(scale)
    assert_same_rows(job(spark, folder), folder, sql)

"""Account jobs against brute-force SQL over the same Parquet tables (regular and odd data)."""

from __future__ import annotations

import os

import pytest
from compare import assert_same, duck

from reviewlens.plans import accounts, accounts_sql

CASES = [
    (accounts.reviewer_profiles, accounts_sql.REVIEWER_PROFILES_SQL),
    (accounts.review_farming, accounts_sql.REVIEW_FARMING_SQL),
    (accounts.rating_bias, accounts_sql.RATING_BIAS_SQL),
    (accounts.daily_account_flags, accounts_sql.DAILY_ACCOUNT_FLAGS_SQL),
    (accounts.new_account_volume, accounts_sql.NEW_ACCOUNT_VOLUME_SQL),
    (accounts.suspicious_accounts, accounts_sql.SUSPICIOUS_ACCOUNTS_SQL),
    (accounts.reviewer_spike, accounts_sql.REVIEWER_SPIKE_SQL),
    (accounts.product_growth_spike, accounts_sql.PRODUCT_GROWTH_SPIKE_SQL),
    (accounts.new_product_volume, accounts_sql.NEW_PRODUCT_VOLUME_SQL),
    (accounts.seller_affinity, accounts_sql.SELLER_AFFINITY_SQL),
    (accounts.ip_profiles, accounts_sql.IP_PROFILES_SQL),
    (accounts.account_clusters, accounts_sql.ACCOUNT_CLUSTERS_SQL),
    (accounts.shared_origin_flags, accounts_sql.SHARED_ORIGIN_FLAG_REFRESH_SQL),
    (accounts.reviewer_behavior_score, accounts_sql.REVIEWER_BEHAVIOR_SCORE_SQL),
    (accounts.reviewer_outliers, accounts_sql.REVIEWER_OUTLIERS_SQL),
    (accounts.seller_risk, accounts_sql.SELLER_RISK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, which, job, sql):
    folder = os.path.join(data_root, which)
    want = duck(folder, sql)
    assert_same(job(spark, folder), want, list(want.columns))

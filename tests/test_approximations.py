"""Tests that approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from creditloom.plans.accounts import jobs as accounts
from creditloom.plans.accounts import sql as account_sql
from creditloom.plans.geo import stores
from creditloom.plans.monitoring import jobs as monitoring
from creditloom.plans.sql import MATURED, gini
from tests.support import to_pandas


def is_within_rank_error(values, estimate, quantile, tolerance):
    lower_rank = (values < estimate).mean()
    upper_rank = (values <= estimate).mean()
    return lower_rank - tolerance <= quantile <= upper_rank + tolerance


def test_account_percentiles(spark, large_dir, large_db):
    groups = (
        large_db.sql(account_sql.REPORTED_TERMS)
        .df()
        .groupby(["loan_type", "measure"])["x"]
    )
    approx = accounts.approx_account_percentiles(spark, large_dir).collect()
    assert len(approx) == groups.ngroups
    for row in approx:
        values = groups.get_group((row.loan_type, row.measure))
        assert row.accounts == len(values)
        for estimate, quantile in ((row.p1, 0.01), (row.median, 0.5), (row.p95, 0.95)):
            assert is_within_rank_error(values, estimate, quantile, 0.002)


def test_segment_gini(spark, large_dir, large_db):
    segments_sql = f"""
        SELECT label, risk_score AS score, p AS product, m AS month FROM ({MATURED}),
        unnest([coalesce(upper(product), '(missing)'), '(all)']) products(p),
        unnest([strftime(decision_date, '%Y-%m'), '(all)']) months(m)
    """
    keys = ["product", "month"]
    exact_columns = ["product", "month", "cases", "bads"]
    exact = large_db.sql(gini(segments_sql, "product, month")).df().sort_values(keys)
    approx = to_pandas(monitoring.approx_segment_gini(spark, large_dir)).sort_values(
        keys
    )
    assert approx[exact_columns].values.tolist() == exact[exact_columns].values.tolist()
    assert np.allclose(approx["gini"], exact["gini"], rtol=0, atol=0.01, equal_nan=True)


def test_customer_density(spark, odd_dir, odd_db):
    geocoded_cases = odd_db.sql(
        "FROM loan_cases WHERE isfinite(lat) AND isfinite(lon) ORDER BY case_id"
    ).df()
    approx = to_pandas(stores.approx_customer_density(spark, odd_dir)).sort_values(
        "case_id"
    )
    points = (geocoded_cases["lat"] + 1j * geocoded_cases["lon"]).to_numpy()
    distances = np.abs(points[:, None] - points)
    for name, radius in stores.CASE_RADII.items():
        low, high = ((distances < factor * radius).sum(axis=1) for factor in (0.8, 1.2))
        assert approx[name].between(low, high).all()

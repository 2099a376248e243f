"""Tests for the boosted-tree jobs: cohorts, splits, outputs, holdout accuracy and data leakage.

Most use few boosting rounds for speed; the mandate model is also run with its defaults.
"""

import inspect

import pytest

from creditloom.jobs import JOBS
from creditloom.plans.mandates import sql as mandate_sql
from creditloom.plans.sql import MATURED, month
from tests.support import pairwise_gini, rows

FAILURES = " + ".join(f"undebited_{attempt}" for attempt in range(1, 7))


def gini(pdf, score_expr):
    return pairwise_gini(pdf["label"], pdf.eval(score_expr).fillna(0))


@pytest.fixture(scope="module")
def mandate_cohort(large_db):
    return large_db.sql(
        f"""SELECT case_id, label, decision_date, risk_score, {FAILURES} AS failures
        FROM ({mandate_sql.ATTEMPT_FEATURES}) JOIN ({MATURED}) USING (case_id)
        WHERE product = 'CD' AND coalesce(bureau_score, 300) >= 300 AND isfinite(risk_score)"""
    ).df()


def test_boosting_jobs_default_to_200_rounds():
    job_params = [inspect.signature(job).parameters for job in JOBS.values()]
    assert {
        params["rounds"].default for params in job_params if "rounds" in params
    } == {200}

"""Test point-in-time boundaries, wide tables and loan calculations on hand-built rows.

All phone numbers are synthetic.
"""

import datetime as dt
import re

import pytest

from creditloom.plans.accounts import jobs as accounts
from creditloom.sources.tables import read_table
from tests.support import day, parse_timestamp, rows, write_tables

PHONE, DECIDED = "1000000001", day("2019-06-01")


def make_loan_case(case_id, decision_date=DECIDED, phone=PHONE):
    return {
        "case_id": case_id,
        "client_id": case_id,
        "phone": phone,
        "decision_date": decision_date,
    }


def line(bill_id, billed_at, phone=PHONE):
    fields = {
        "bill_id": bill_id,
        "store_code": "S",
        "item_code": "I",
        "quantity": 1,
        "amount": 10,
    }
    return {
        **fields,
        "phone": phone,
        "bill_date": parse_timestamp(billed_at),
        "feed": "till",
    }


def make_activity(activity_id, days_before_decision, category="FUEL"):
    activity_date = f"{DECIDED - dt.timedelta(days=days_before_decision):%d%b%Y}"
    fields = {"activity_type": "Earn", "category": category, "points": activity_id}
    return {
        **fields,
        "activity_id": activity_id,
        "phone": PHONE,
        "activity_date": activity_date,
    }


def test_estimates_recover_exact_annuity_terms(spark, tmp_path):
    terms = {
        "principal": 100_000,
        "balance": 0,
        "emi": 8884.878868,
        "rate": 1200,
        "tenure": 12,
    }
    account = {
        "case_id": 1,
        "account_id": "a",
        "loan_type": 5,
        "closed_on": "01-01-19",
        **terms,
    }
    estimates_df = accounts.account_term_estimates(
        spark, write_tables(tmp_path, bureau_accounts=[account])
    )
    expected = (8884.878868, 8884.878868, 6.618546, 6.618546, 12, 12)
    assert estimates_df.first()[2:8] == pytest.approx(expected)

"""Field profiles against values decoded one by one."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from ledgerloom.plans.profile import extract_field_profile
from tests import bruteforce as plain


def values_of(tables: str) -> dict:
    """``{(layout, field): values}``; text is str, numbers are numbers or None."""
    values = defaultdict(list)
    for r in plain.trxn_rows(tables):
        for name in ("trxn_id", "trxn_dt", "trxn_tm", "trxn_amnt"):
            values["trxn", name].append(r[name])
    for r in plain.custmast_rows(tables):
        for name in ("cust_id", "cust_fst_nm", "cust_lst_nm", "cust_dob", "cust_income"):
            values["custmast", name].append(r[name])
        values["custmast", "cust_phone_no"] += r["phones"]
    fields = {
        "H": {"hdr_rec_type": "rec_type", "hdr_feed_name": "feed_name", "hdr_bus_date": "bus_date"},
        "D": {"dtl_rec_type": "rec_type", "dtl_acct_id": "acct_id", "dtl_txn_count": "txn_count", "dtl_amount": "amount"},
        "T": {"trl_rec_type": "rec_type", "trl_record_count": "trl_count", "trl_total_amount": "trl_total"},
    }
    for r in plain.feed_rows(tables)[1]:
        for name, key in fields.get(r["rec_type"], {}).items():
            values["feed", name].append(r[key])
        if r["rec_type"] == "D":
            values["feed", "dtl_txn_code"] += r["codes"]
    return values


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_profile(spark, data_root, name):
    tables = os.path.join(data_root, name)
    if not os.path.isdir(tables):
        pytest.skip(f"no {name} tables")
    got = {(r.layout, r.field): tuple(r)[2:] for r in extract_field_profile(spark, tables).collect()}
    assert len(got) == 4 + 11 + 6 + 12
    for field, values in values_of(tables).items():
        usable = {v for v in values if v not in ("", None)}
        numbers = [v for v in usable if not isinstance(v, str)]
        blank, unreadable = values.count(""), values.count(None)
        assert got[field] == (len(values), blank, unreadable, len(usable), min(numbers, default=None), max(numbers, default=None)), field


def test_fields_without_values_have_a_row(spark, small):
    from ledgerloom.layouts import feed_layout
    from ledgerloom.plans.profile import FEED_VIEWS, profile_fields

    nothing = spark.createDataFrame([], "file string, record_no bigint, record binary")
    assert {tuple(r)[1:] for r in profile_fields(nothing, feed_layout(), "ebcdic", FEED_VIEWS).collect()} == {(0, 0, 0, 0, None, None)}

"""Scans, projections and feed views checked record by record against plain Python."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from ledgerloom.plans import extracts, feeds

from . import bruteforce


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_raw_and_typed_scans(spark, tables):
    want = {(r["file"], r["record_no"]): r for r in bruteforce.trxn_rows(tables)}
    raw = {(r.file, r.record_no): bytes(r.record) for r in extracts.fixed_record_scan(spark, tables).collect()}
    assert raw == {k: v["record"] for k, v in want.items()}
    for job, folder in ((extracts.ebcdic_extract_scan, "/ebcdic/"), (extracts.ascii_extract_scan, "/ascii/")):
        got = {(r.file, r.record_no): (r.trxn_id, r.trxn_dt, r.trxn_tm, r.trxn_amnt) for r in job(spark, tables).collect()}
        assert got == {
            k: (v["trxn_id"], v["trxn_dt"], v["trxn_tm"], v["trxn_amnt"]) for k, v in want.items() if folder in k[0]
        }


def test_customer_master_projections(spark, tables):
    want = {(r["file"], r["record_no"]): r for r in bruteforce.custmast_rows(tables)}
    incomes = {(r.file, r.record_no): (r.cust_id, r.cust_income) for r in extracts.binary_columns(spark, tables).collect()}
    assert incomes == {k: (v["cust_id"], v["cust_income"]) for k, v in want.items()}
    names = {(r.file, r.record_no): (r.cust_nm.cust_fst_nm, r.cust_nm.cust_lst_nm) for r in extracts.nested_groups(spark, tables).collect()}
    assert names == {k: (v["cust_fst_nm"], v["cust_lst_nm"]) for k, v in want.items()}
    slots = {(r.file, r.record_no, r.slot): r.cust_phone_no for r in extracts.occurs_arrays(spark, tables).collect()}
    assert slots == {(k[0], k[1], i): v["phones"][i] for k, v in want.items() for i in range(2)}


def test_record_routes_and_typed_feed_tables(spark, tables):
    files, recs = bruteforce.feed_rows(tables)
    routes = {(r.file, r.record_no): (r.rec_type, r.route) for r in feeds.split_record_types(spark, tables).collect()}
    names = {"H": "header", "D": "detail", "T": "trailer"}
    assert routes == {(r["file"], r["record_no"]): (r["rec_type"], names.get(r["rec_type"], "reject")) for r in recs}
    details = {(r.file, r.record_no): r for r in feeds.feed_to_parquet(spark, tables).collect()}
    want = [r for r in recs if r["rec_type"] == "D"]
    assert set(details) == {(r["file"], r["record_no"]) for r in want}
    for r in want:
        d = details[(r["file"], r["record_no"])]
        n = r["txn_count"]
        codes = None if n is None else r["codes"][: min(n, 5)]
        assert (d.acct_id, d.txn_count, d.txn_codes, d.amount) == (r["acct_id"], n, codes, r["amount"])


def test_overlay_views_read_every_record_every_way(spark, tables):
    _, recs = bruteforce.feed_rows(tables)
    got = {(r.file, r.record_no): r for r in feeds.redefines_views(spark, tables).collect()}
    assert len(got) == len(recs)
    for r in recs:
        g = got[(r["file"], r["record_no"])]
        raw = r["record"]
        assert g.rec_type == r["rec_type"]
        assert (g.hdr.feed_name, g.hdr.bus_date, g.hdr.run_time) == (r["feed_name"], r["bus_date"], bruteforce.display(raw[29:35], "cp037"))
        assert (g.dtl.acct_id, g.dtl.txn_count, g.dtl.txn_codes, g.dtl.amount) == (r["acct_id"], r["txn_count"], r["codes"], r["amount"])
        assert (g.trl.record_count, g.trl.total_amount) == (r["trl_count"], r["trl_total"])


def test_control_totals(spark, tables):
    files, recs = bruteforce.feed_rows(tables)
    want = {}
    for f in files:
        dets = [r for r in recs if r["file"] == f and r["rec_type"] == "D"]
        amounts = [r["amount"] for r in dets if r["amount"] is not None]
        want[f] = (len(dets), sum(amounts, Decimal("0.00")), len(dets) - len(amounts))
    got = {r.file: (r.detail_count, r.detail_total, r.bad_amounts) for r in feeds.control_totals(spark, tables).collect()}
    assert got == want


def test_counted_arrays_count_codes(spark, tables):
    _, recs = bruteforce.feed_rows(tables)
    got = Counter(len(r.codes) if r.codes is not None else -1 for r in feeds.counted_arrays(spark, tables).collect())
    want = Counter(min(r["txn_count"], 5) if r["txn_count"] is not None else -1 for r in recs if r["rec_type"] == "D")
    assert got == want


def test_roundtrip_audit(spark, tables):
    want = {}
    for r in bruteforce.trxn_rows(tables):
        enc = bruteforce.encoding_of(r["file"])
        w = want.setdefault(r["file"], [0, 0, 0, 0])
        w[0] += 1
        if r["trxn_id"] is None or r["trxn_amnt"] is None:
            w[3] += 1
            continue
        cents = int(r["trxn_amnt"] * 100)
        again = (
            bytes.fromhex(f"{r['trxn_id']:09d}F")
            + r["trxn_dt"].ljust(8).encode(enc)
            + r["trxn_tm"].ljust(6).encode(enc)
            + bytes.fromhex(f"{abs(cents):09d}" + ("D" if cents < 0 else "C"))
        )
        if again == r["record"]:
            w[1] += 1
        else:
            w[2] += 1
    got = {r.file: [r.records, r.reproduced, r.differing, r.unreadable] for r in extracts.extract_roundtrip_audit(spark, tables).collect()}
    assert got == want


def test_customer_master_latest(spark, tables):
    modified = {f["path"]: f["modified"] for f in bruteforce.rows(tables, "custmast_extract", ["path", "modified"])}
    groups = {}
    for r in bruteforce.custmast_rows(tables):
        groups.setdefault(r["cust_id"], []).append(r)
    got = {r.cust_id: r for r in extracts.customer_master_latest(spark, tables).collect()}
    assert set(got) == set(groups)
    for cid, recs in groups.items():
        last = max(recs, key=lambda r: (modified[r["file"]], r["file"], r["record_no"]))
        g = got[cid]
        assert (g.records, g.files, g.latest_file) == (len(recs), len({r["file"] for r in recs}), last["file"])
        assert (g.cust_nm.cust_fst_nm, g.cust_dob, g.cust_income) == (last["cust_fst_nm"], last["cust_dob"], last["cust_income"])
        assert [p.cust_phone_no for p in g.cust_phone_numbers] == last["phones"]


def test_views_encode_back_to_their_records(spark, tables):
    from ledgerloom.layouts import feed_layout
    from ledgerloom.operators.encode import encode_records
    from ledgerloom.plans.extracts import landed
    from ledgerloom.sources.extracts import read_extract

    typed = read_extract(landed(spark, tables, "ledger_feed"), feed_layout(), "ebcdic")
    originals = {(r["file"], r["record_no"]): r["record"] for r in bruteforce.feed_rows(tables)[1]}
    headers = typed.where("hdr_rec.hdr_rec_type = 'H' AND hdr_rec.hdr_bus_date IS NOT NULL AND hdr_rec.hdr_run_time IS NOT NULL")
    flat = headers.select("file", "record_no", "hdr_rec.*")
    encoded = encode_records(flat, feed_layout(), "ebcdic", view="hdr_rec").collect()
    assert encoded
    for r in encoded:
        assert bytes(r.record) == originals[(r.file, r.record_no)]
    trailers = typed.where("trl_rec.trl_rec_type = 'T' AND trl_rec.trl_record_count IS NOT NULL AND trl_rec.trl_total_amount IS NOT NULL")
    encoded = encode_records(trailers.select("file", "record_no", "trl_rec.*"), feed_layout(), "ebcdic", view="trl_rec").collect()
    assert encoded
    for r in encoded:
        assert bytes(r.record)[:17] == originals[(r.file, r.record_no)][:17]

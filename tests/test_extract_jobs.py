"""Extract jobs against plain-Python decoding of the same landed files."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerloom.plans import extracts, ledger

from . import bruteforce


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def keyed(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_trxn_conversion_matches_python(spark, tables):
    got = [r.asDict() for r in extracts.trxn_extract_to_parquet(spark, tables).collect()]
    want = bruteforce.trxn_rows(tables)
    assert len(got) == len(want)
    g = keyed(got, "file", "record_no")
    for w in want:
        r = g[(w["file"], w["record_no"])]
        assert (r["trxn_id"], r["trxn_dt"], r["trxn_tm"], r["trxn_amnt"]) == (w["trxn_id"], w["trxn_dt"], w["trxn_tm"], w["trxn_amnt"])


def test_daily_net_amounts(spark, tables):
    got = {r.trxn_dt: (r.transactions, r.net_amount, r.null_amounts, r.debits) for r in extracts.daily_net_amounts(spark, tables).collect()}
    assert got == bruteforce.daily_net_amounts(tables)


def test_packed_columns_and_quarantine(spark, tables):
    want = keyed(bruteforce.trxn_rows(tables), "file", "record_no")
    for r in extracts.packed_columns(spark, tables).collect():
        w = want[(r.file, r.record_no)]
        assert r.amnt_hex == w["record"][19:24].hex().upper()
        assert (r.trxn_id, r.trxn_amnt) == (w["trxn_id"], w["trxn_amnt"])
    bad = {(r.file, r.record_no): r.problems for r in extracts.trxn_invalid_records(spark, tables).collect()}
    for key, w in want.items():
        problems = sorted(
            p
            for p, broken in [
                ("bad_amount", w["trxn_amnt"] is None),
                ("bad_date", bruteforce.real_date(w["trxn_dt"]) is None),
                ("bad_id", w["trxn_id"] is None),
                ("bad_time", bruteforce.real_time(w["trxn_tm"]) is None),
            ]
            if broken
        )
        assert bad.get(key, []) == problems


def test_transaction_records_reproduce_original_bytes(spark, tables):
    originals = keyed(bruteforce.trxn_rows(tables), "file", "record_no")
    got = extracts.transaction_records(spark, tables).collect()
    assert got
    for r in got:
        assert bytes(r.record) == originals[(r.file, r.record_no)]["record"]


def test_rebuilt_ebcdic_decodes_like_ascii_source(spark, tables):
    source = keyed(bruteforce.trxn_rows(tables), "file", "record_no")
    for r in extracts.rebuild_ebcdic_extract(spark, tables).collect():
        s = source[(r.source_path, r.record_no)]
        rec = bytes(r.record)
        assert rec[0:5] == s["record"][0:5] and rec[19:24] == s["record"][19:24]
        assert rec[5:19].decode("cp037") == s["record"][5:19].decode("latin-1")
        assert r.target_path == r.source_path.replace("/ascii/", "/ebcdic/") + ".ebcdic"


def test_late_landed_files(spark, tables):
    got = {r.file: (r.latest_dt, r.days_late) for r in extracts.late_landed_files(spark, tables).collect()}
    assert got == bruteforce.late_files(tables)


def test_duplicate_files(spark, tables):
    got = {r.file: (r.original, r.copies) for r in extracts.duplicate_extract_files(spark, tables).collect()}
    want = {}
    for name in ("trxn_extract", "ledger_extract", "custmast_extract", "ledger_feed"):
        groups = defaultdict(list)
        for f in bruteforce.rows(tables, name):
            if f["length"] > 0:
                groups[f["content"]].append(f)
        for same in groups.values():
            if len(same) > 1:
                first = min(same, key=lambda f: (f["modified"], f["path"]))
                for f in same:
                    want[f["path"]] = (first["path"], len(same))
    assert got == want


def test_file_length_audit_covers_every_file(spark, tables):
    got = extracts.file_length_audit_all(spark, tables).collect()
    total = sum(len(bruteforce.rows(tables, n, ["path"])) for n in extracts.RECORD_LENGTHS)
    assert len(got) == total
    for r in got:
        assert r.record_count * r.record_length + r.leftover_bytes == r.length
        assert r.passed == (r.leftover_bytes == 0)


def test_customer_master(spark, tables):
    want = keyed(bruteforce.custmast_rows(tables), "file", "record_no")
    got = extracts.custmast_extract_to_parquet(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        w = want[(r.file, r.record_no)]
        assert r.cust_nm.cust_fst_nm == w["cust_fst_nm"] and r.cust_nm.cust_lst_nm == w["cust_lst_nm"]
        assert [p.cust_phone_no for p in r.cust_phone_numbers] == w["phones"]
        assert (r.cust_id, r.cust_dob, r.cust_income) == (w["cust_id"], w["cust_dob"], w["cust_income"])
    encoded = extracts.custmast_encoded(spark, tables).collect()
    for r in encoded:
        assert bytes(r.record) == want[(r.file, r.record_no)]["record"]


def test_income_by_birth_decade(spark, tables):
    acc = defaultdict(list)
    for w in bruteforce.custmast_rows(tables):
        d = bruteforce.real_date(w["cust_dob"])
        acc[d.year // 10 * 10 if d else None].append(w)
    got = {r.decade: r for r in extracts.customer_income_by_birth_decade(spark, tables).collect()}
    assert set(got) == set(acc)
    for decade, ws in acc.items():
        r = got[decade]
        incomes = [w["cust_income"] for w in ws]
        assert (r.records, r.customers, int(r.total_income), r.max_income) == (len(ws), len({w["cust_id"] for w in ws}), sum(incomes), max(incomes))
        assert r.avg_income == pytest.approx(sum(incomes) / len(incomes))


def test_ledger_conversion_and_totals(spark, tables):
    want = bruteforce.ledger_rows(tables)
    got = keyed([r.asDict() for r in ledger.ledger_extract_to_parquet(spark, tables).collect()], "file", "record_no")
    assert len(got) == len(want)
    fields = ["trxn_id", "acct_id", "trxn_amt", "trxn_type", "trxn_date", "trxn_time", "post_date", "post_time", "currency_code", "channel_code", "trxn_desc"]
    for w in want:
        r = got[(w["file"], w["record_no"])]
        assert [r[f] for f in fields] == [w[f] for f in fields]
    totals = defaultdict(lambda: [0, Decimal("0.00"), Decimal("0.00"), 0])
    for w in want:
        t = totals[(w["post_date"], w["currency_code"], w["channel_code"])]
        t[0] += 1
        if w["trxn_type"] == "D" and w["trxn_amt"] is not None:
            t[1] += w["trxn_amt"]
        elif w["trxn_type"] == "C" and w["trxn_amt"] is not None:
            t[2] += w["trxn_amt"]
        t[3] += w["trxn_type"] not in ("D", "C")
    got_totals = {
        (r.post_date, r.currency_code, r.channel_code): [r.transactions, r.debit_total, r.credit_total, r.other_type]
        for r in ledger.ledger_channel_daily_totals(spark, tables).collect()
    }
    assert got_totals == dict(totals)


def test_account_positions_and_top_accounts(spark, tables):
    want = bruteforce.ledger_rows(tables)
    pos = defaultdict(lambda: [Decimal("0.00"), Decimal("0.00"), 0, []])
    for w in want:
        if w["acct_id"] is None:
            continue
        p = pos[(w["acct_id"], w["currency_code"])]
        if w["trxn_amt"] is not None and w["trxn_type"] == "C":
            p[0] += w["trxn_amt"]
        if w["trxn_amt"] is not None and w["trxn_type"] == "D":
            p[1] += w["trxn_amt"]
        p[2] += 1
        if w["trxn_date"] is not None:
            p[3].append(w["trxn_date"])
    got = {(r.acct_id, r.currency_code): r for r in ledger.account_net_positions(spark, tables).collect()}
    assert set(got) == set(pos)
    for k, (c, d, n, dates) in pos.items():
        r = got[k]
        assert (r.credits, r.debits, r.net, r.transactions) == (c, d, c - d, n)
        assert (r.first_date, r.last_date) == ((min(dates), max(dates)) if dates else (None, None))
    per = defaultdict(lambda: [0, Decimal("0.00")])
    for w in want:
        if w["acct_id"] is not None:
            per[(w["currency_code"], w["acct_id"])][0] += 1
            per[(w["currency_code"], w["acct_id"])][1] += abs(w["trxn_amt"] or 0)
    expected = []
    for cur in {c for c, _ in per}:
        ranked = sorted(((a, v) for (c, a), v in per.items() if c == cur), key=lambda x: (-x[1][0], x[0]))[:10]
        expected += [(cur, i + 1, a, v[0], v[1]) for i, (a, v) in enumerate(ranked)]
    got_top = [(r.currency_code, r.rank, r.acct_id, r.transactions, r.gross) for r in ledger.top_accounts_by_volume(spark, tables).collect()]
    assert sorted(got_top) == sorted(expected)


def test_timestamps_lags_and_quarantine(spark, tables):
    want = keyed(bruteforce.ledger_rows(tables), "file", "record_no")
    got = ledger.ledger_timestamps(spark, tables).collect()
    lags = defaultdict(list)
    for r in got:
        w = want[(r.file, r.record_no)]
        t = bruteforce.timestamp(w["trxn_date"], w["trxn_time"])
        p = bruteforce.timestamp(w["post_date"], w["post_time"])
        assert (r.trxn_ts, r.post_ts) == (t, p)
        assert r.lag_seconds == (int((p - t).total_seconds()) if t and p else None)
        if r.lag_seconds is not None:
            lags[w["channel_code"]].append(r.lag_seconds)
    stats = {r.channel_code: r for r in ledger.posting_lag_by_channel(spark, tables).collect()}
    assert set(stats) == set(lags)
    for ch, values in lags.items():
        values.sort()
        r = stats[ch]
        assert (r.records, r.min_lag, r.max_lag, r.over_one_day) == (len(values), values[0], values[-1], sum(v > 86400 for v in values))
        assert r.median_lag == values[(len(values) + 1) // 2 - 1]
    quarantined = {(r.file, r.record_no): r.problems for r in ledger.ledger_invalid_records(spark, tables).collect()}
    for key, w in want.items():
        t = bruteforce.timestamp(w["trxn_date"], w["trxn_time"])
        p = bruteforce.timestamp(w["post_date"], w["post_time"])
        problems = [
            code
            for code, broken in [
                ("bad_account", w["acct_id"] is None),
                ("bad_amount", w["trxn_amt"] is None),
                ("bad_currency", not (len(w["currency_code"]) == 3 and w["currency_code"].isascii() and w["currency_code"].isupper() and w["currency_code"].isalpha())),
                ("bad_post_time", p is None),
                ("bad_trxn_time", t is None),
                ("bad_type", w["trxn_type"] not in ("D", "C")),
                ("post_before_trxn", t is not None and p is not None and p < t),
            ]
            if broken
        ]
        assert quarantined.get(key, []) == problems


def test_percentiles_are_within_rank_error(spark, tables):
    amounts = defaultdict(list)
    for w in bruteforce.ledger_rows(tables):
        if w["trxn_amt"] is not None:
            amounts[w["channel_code"]].append(float(w["trxn_amt"]))
    for r in ledger.approx_amount_percentiles_by_channel(spark, tables).collect():
        values = sorted(amounts[r.channel_code])
        n = len(values)
        assert r.records == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in values
            target = -(-q * n // 1)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_duplicate_ledger_ids(spark, tables):
    by_id = defaultdict(list)
    for w in bruteforce.ledger_rows(tables):
        by_id[w["trxn_id"]].append(w)
    want = {}
    for tid, ws in by_id.items():
        if len(ws) > 1:
            amounts = [w["trxn_amt"] for w in ws]
            same = None not in amounts and len(set(amounts)) == 1
            want[tid] = (len(ws), len({w["file"] for w in ws}), min(w["file"] for w in ws), same)
    got = {r.trxn_id: (r.occurrences, r.files, r.first_file, r.same_amount) for r in ledger.duplicate_ledger_ids(spark, tables).collect()}
    assert got == want


def test_transcoded_ledger_records(spark, tables):
    source = keyed(bruteforce.ledger_rows(tables), "file", "record_no")
    got = ledger.transcode_extract(spark, tables).collect()
    assert len(got) == sum(1 for k in source if "/ascii/" in k[0])
    for r in got:
        src = source[(r.file, r.record_no)]["record"]
        rec = bytes(r.record)
        assert rec[10:22] == src[10:22]
        assert rec[:10].decode("cp037") == src[:10].decode("latin-1")
        assert rec[22:].decode("cp037") == src[22:].decode("latin-1")


def test_text_and_display_columns_cover_all_records(spark, tables):
    n = len(bruteforce.ledger_rows(tables))
    assert ledger.text_columns(spark, tables).count() == n
    assert Counter(r.trxn_date is None for r in ledger.display_columns(spark, tables).collect()) == Counter(
        w["trxn_date"] is None for w in bruteforce.ledger_rows(tables)
    )


@pytest.mark.parametrize(
    "job, sql",
    [
        (extracts.file_length_audit_all, extracts.FILE_LENGTH_AUDIT_SQL),
        (extracts.duplicate_extract_files, extracts.DUPLICATE_EXTRACT_FILES_SQL),
        (extracts.trxn_extract_to_parquet, extracts.TRXN_RECORDS_SQL),
        (extracts.daily_net_amounts, extracts.DAILY_NET_AMOUNTS_SQL),
        (extracts.ebcdic_extract_scan, extracts.EBCDIC_SCAN_SQL),
        (extracts.ascii_extract_scan, extracts.ASCII_SCAN_SQL),
        (ledger.ledger_extract_to_parquet, ledger.LEDGER_RECORDS_SQL),
        (ledger.text_columns, ledger.TEXT_COLUMNS_SQL),
        (ledger.display_columns, ledger.DISPLAY_COLUMNS_SQL),
        (ledger.ledger_channel_daily_totals, ledger.LEDGER_CHANNEL_DAILY_TOTALS_SQL),
        (ledger.account_net_positions, ledger.ACCOUNT_NET_POSITIONS_SQL),
        (ledger.duplicate_ledger_ids, ledger.DUPLICATE_LEDGER_IDS_SQL),
        (extracts.packed_columns, extracts.PACKED_COLUMNS_SQL),
        (extracts.trxn_invalid_records, extracts.TRXN_INVALID_RECORDS_SQL),
        (extracts.binary_columns, extracts.BINARY_COLUMNS_SQL),
        (extracts.occurs_arrays, extracts.OCCURS_ARRAYS_SQL),
        (ledger.top_accounts_by_volume, ledger.TOP_ACCOUNTS_BY_VOLUME_SQL),
        (ledger.ledger_timestamps, ledger.LEDGER_TIMESTAMPS_SQL),
        (ledger.ledger_invalid_records, ledger.LEDGER_INVALID_RECORDS_SQL),
        (ledger.posting_lag_by_channel, ledger.POSTING_LAG_BY_CHANNEL_SQL),
        (extracts.customer_income_by_birth_decade, extracts.CUSTOMER_INCOME_BY_BIRTH_DECADE_SQL),
        (extracts.late_landed_files, extracts.LATE_LANDED_FILES_SQL),
        (extracts.extract_roundtrip_audit, extracts.EXTRACT_ROUNDTRIP_AUDIT_SQL),
    ],
)
def test_listing_jobs_match_result_sql(spark, tables, job, sql):
    import duckdb

    con = duckdb.connect()
    for name in extracts.RECORD_LENGTHS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}.parquet')")

    def norm(row):
        return tuple(tuple(v) if isinstance(v, list) else v for v in row)

    assert Counter(norm(r) for r in job(spark, tables).collect()) == Counter(norm(r) for r in con.sql(sql).fetchall())

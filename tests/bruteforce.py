"""Plain-Python decoders and job results, written independently of the library.

They read the source tables with pyarrow and decode bytes with Python's own
codecs and ``decimal``, record by record, so they share no code (and no
mistake) with the Spark expressions under test.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pyarrow.parquet as pq

DIGITS = re.compile(r"[0-9]+")


def rows(tables: str, name: str, columns=None) -> list[dict]:
    return pq.read_table(os.path.join(tables, f"{name}.parquet"), columns=columns).to_pylist()


def encoding_of(path: str) -> str:
    return "cp037" if path.split("/")[-2].lower() == "ebcdic" else "latin-1"


def records(path: str, content: bytes, length: int):
    if not content or len(content) % length:
        return []
    return [(path, i, content[i * length : (i + 1) * length]) for i in range(len(content) // length)]


def packed(raw: bytes, scale: int = 0):
    h = raw.hex().upper()
    digits, sign = h[:-1], h[-1]
    if not DIGITS.fullmatch(digits) or sign not in "ABCDEF":
        return None
    value = int(digits)
    if sign in "BD":
        value = -value
    return Decimal(value).scaleb(-scale) if scale else value


def text(raw: bytes, encoding: str) -> str:
    return raw.decode(encoding).rstrip(" ")


def display(raw: bytes, encoding: str):
    s = raw.decode(encoding)
    return int(s) if DIGITS.fullmatch(s) and len(s) == len(raw) else None


def real_date(s):
    if s is None:
        return None
    s = str(s).zfill(8) if isinstance(s, int) else s
    if not re.fullmatch(r"[0-9]{8}", s):
        return None
    try:
        return date(int(s[:4]), int(s[4:6]), int(s[6:]))
    except ValueError:
        return None


def real_time(s):
    if s is None:
        return None
    s = str(s).zfill(6) if isinstance(s, int) else s
    if not re.fullmatch(r"[0-9]{6}", s):
        return None
    h, m, sec = int(s[:2]), int(s[2:4]), int(s[4:])
    return (h, m, sec) if h <= 23 and m <= 59 and sec <= 59 else None


def timestamp(d, t):
    day, tm = real_date(d), real_time(t)
    if day is None or tm is None:
        return None
    return datetime(day.year, day.month, day.day, *tm)


# ------------------------------------------------------------------ layouts ---


def trxn_rows(tables: str) -> list[dict]:
    out = []
    for f in rows(tables, "trxn_extract"):
        enc = encoding_of(f["path"])
        for path, no, rec in records(f["path"], f["content"], 24):
            out.append(
                dict(
                    file=path,
                    record_no=no,
                    trxn_id=packed(rec[0:5]),
                    trxn_dt=text(rec[5:13], enc),
                    trxn_tm=text(rec[13:19], enc),
                    trxn_amnt=packed(rec[19:24], 2),
                    record=rec,
                    modified=f["modified"],
                )
            )
    return out


def ledger_rows(tables: str) -> list[dict]:
    out = []
    for f in rows(tables, "ledger_extract"):
        enc = encoding_of(f["path"])
        for path, no, r in records(f["path"], f["content"], 77):
            out.append(
                dict(
                    file=path,
                    record_no=no,
                    trxn_id=text(r[0:10], enc),
                    acct_id=packed(r[10:17]),
                    trxn_amt=packed(r[17:22], 2),
                    trxn_type=text(r[22:23], enc),
                    trxn_date=display(r[23:31], enc),
                    trxn_time=display(r[31:37], enc),
                    post_date=display(r[37:45], enc),
                    post_time=display(r[45:51], enc),
                    currency_code=text(r[51:54], enc),
                    channel_code=text(r[54:57], enc),
                    trxn_desc=text(r[57:77], enc),
                    record=r,
                )
            )
    return out


def custmast_rows(tables: str) -> list[dict]:
    out = []
    for f in rows(tables, "custmast_extract"):
        enc = encoding_of(f["path"])
        for path, no, r in records(f["path"], f["content"], 150):
            out.append(
                dict(
                    file=path,
                    record_no=no,
                    cust_id=text(r[0:10], enc),
                    cust_fst_nm=text(r[10:60], enc),
                    cust_lst_nm=text(r[60:110], enc),
                    cust_dob=text(r[110:118], enc),
                    phones=[text(r[118:130], enc), text(r[130:142], enc)],
                    cust_income=int.from_bytes(r[142:150], "big"),
                    record=r,
                )
            )
    return out


def feed_rows(tables: str) -> tuple[list[str], list[dict]]:
    files, out = [], []
    for f in rows(tables, "ledger_feed"):
        files.append(f["path"])
        for path, no, r in records(f["path"], f["content"], 80):
            count = display(r[13:14], "cp037")
            out.append(
                dict(
                    file=path,
                    record_no=no,
                    rec_type=r[0:1].decode("cp037"),
                    feed_name=text(r[1:21], "cp037"),
                    bus_date=display(r[21:29], "cp037"),
                    acct_id=text(r[1:13], "cp037"),
                    txn_count=count,
                    codes=[text(r[14 + 3 * i : 17 + 3 * i], "cp037") for i in range(5)],
                    amount=packed(r[29:34], 2),
                    trl_count=display(r[1:10], "cp037"),
                    trl_total=packed(r[10:17], 2),
                    record=r,
                )
            )
    return files, out


# ---------------------------------------------------------------------- jobs ---


def daily_net_amounts(tables: str) -> dict:
    acc = defaultdict(lambda: [0, Decimal("0.00"), 0, 0])
    for r in trxn_rows(tables):
        a = acc[r["trxn_dt"]]
        a[0] += 1
        if r["trxn_amnt"] is None:
            a[2] += 1
        else:
            a[1] += r["trxn_amnt"]
            a[3] += r["trxn_amnt"] < 0
    return {k: tuple(v) for k, v in acc.items()}


def reconcile(tables: str) -> dict:
    files, recs = feed_rows(tables)
    out = {}
    for path in files:
        mine = [r for r in recs if r["file"] == path]
        heads = [r for r in mine if r["rec_type"] == "H"]
        dets = [r for r in mine if r["rec_type"] == "D"]
        trls = [r for r in mine if r["rec_type"] == "T"]
        others = [r for r in mine if r["rec_type"] not in "HDT"]
        amounts = [r["amount"] for r in dets if r["amount"] is not None]
        total = sum(amounts, Decimal("0.00")) if amounts else None
        tc = trls[0]["trl_count"] if trls else None
        tt = trls[0]["trl_total"] if trls else None
        issues = []
        if trls and tc != len(dets):
            issues.append("count_mismatch")
        if not heads:
            issues.append("missing_header")
        if not trls:
            issues.append("missing_trailer")
        if len(heads) > 1:
            issues.append("multiple_headers")
        if len(trls) > 1:
            issues.append("multiple_trailers")
        if trls and tt != (total if total is not None else Decimal("0.00")):
            issues.append("total_mismatch")
        if others:
            issues.append("unknown_record_type")
        out[path] = dict(
            feed_name=heads[0]["feed_name"] if heads else None,
            bus_date=heads[0]["bus_date"] if heads else None,
            headers=len(heads),
            details=len(dets),
            trailers=len(trls),
            others=len(others),
            detail_total=total,
            trailer_count=tc,
            trailer_total=tt,
            issues=sorted(issues),
        )
    return out


def card_date(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?", s):
        return None
    try:
        return date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None


def utc_day(ts: datetime) -> date:
    return ts.astimezone(timezone.utc).date() if ts.tzinfo else ts.date()


def late_files(tables: str) -> dict:
    latest = {}
    modified = {}
    for r in trxn_rows(tables):
        d = real_date(r["trxn_dt"])
        modified[r["file"]] = r["modified"]
        if d is not None:
            latest[r["file"]] = max(latest.get(r["file"], d), d)
    out = {}
    for f, d in latest.items():
        m = modified[f]
        m_utc = m.astimezone(timezone.utc) if m.tzinfo else m.replace(tzinfo=timezone.utc)
        deadline = datetime(d.year, d.month, d.day, tzinfo=timezone.utc) + timedelta(days=3)
        if m_utc > deadline:
            out[f] = (d, (m_utc.date() - d).days)
    return out

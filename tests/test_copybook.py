"""Copybook parsing: offsets, sizes, fixed source format and rejected clauses."""

from __future__ import annotations

import pytest

from ledgerloom.copybook import CopybookError, Group, parse_copybook
from ledgerloom.layouts import custmast_layout, feed_layout, ledger_layout, trxn_layout


def test_layout_lengths():
    assert trxn_layout().length == 24
    assert ledger_layout().length == 77
    assert custmast_layout().length == 150
    assert feed_layout().length == 80


def test_offsets_of_the_ledger_layout():
    offsets = {n.name: (n.offset, n.size) for n in ledger_layout().children}
    assert offsets["acct_id"] == (10, 7)
    assert offsets["trxn_amt"] == (17, 5)
    assert offsets["post_time"] == (45, 6)
    assert offsets["trxn_desc"] == (57, 20)


def test_groups_occurs_and_binary():
    layout = custmast_layout()
    name = layout.find("cust_nm")
    assert isinstance(name, Group) and [c.name for c in name.children] == ["cust_fst_nm", "cust_lst_nm"]
    phones = layout.find("cust_phone_numbers")
    assert phones.occurs == 2 and phones.offset == 118 and phones.size == 12
    income = layout.find("cust_income")
    assert (income.kind, income.offset, income.size) == ("binary", 142, 8)


def test_redefines_share_offset_zero():
    views = feed_layout().children
    assert [(v.name, v.offset, v.redefines) for v in views] == [
        ("hdr_rec", 0, None),
        ("dtl_rec", 0, "hdr_rec"),
        ("trl_rec", 0, "hdr_rec"),
    ]
    assert feed_layout().find("trl_total_amount").size == 7


FIXED_FORMAT = """\
0BEGIN*
      * A comment line: column 7 holds the indicator.
LEVELS* words in columns 1-6 are ignored, and so is this line
       01  CUSTOMER-REC. *> Top-level. With a period inside the comment.
           05 CUST-ID PIC X(10). *> ten characters
           05 CUST-AMT PIC S9(5)V99 USAGE IS COMP-3.
           05 CUST-FLAGS OCCURS 3 TIMES.
              10 FLAG PIC X.
           05 FILLER PIC X(4).
000END*
"""


def test_fixed_format_and_inline_comments():
    layout = parse_copybook(FIXED_FORMAT)
    assert layout.length == 10 + 4 + 3 + 4
    amt = layout.find("cust_amt")
    assert (amt.kind, amt.size, amt.digits, amt.scale, amt.signed) == ("packed", 4, 7, 2, True)


@pytest.mark.parametrize(
    "line",
    [
        "05 X PIC X(4) VALUE SPACES.",
        "05 X PIC X(4) JUSTIFIED RIGHT.",
        "05 X PIC 9(4) SIGN LEADING SEPARATE.",
        "05 X PIC X(4) OCCURS 1 TO 5 DEPENDING ON Y.",
        "88 IS-ACTIVE VALUE 'A'.",
        "66 ALIAS RENAMES X.",
        "05 X PIC A(4).",
        "05 X PIC S9(4).",
    ],
)
def test_unknown_clauses_are_rejected(line):
    text = f"       01 REC.\n          05 A PIC X.\n          {line}\n"
    with pytest.raises(CopybookError):
        parse_copybook(text)


def test_standalone_77_item_is_rejected():
    with pytest.raises(CopybookError):
        parse_copybook("       77 COUNTER PIC 9(4).\n")

"""The copybooks of the four landed extract layouts.

Each is plain copybook text in fixed source format (code starts in column 8),
parsed by :func:`ledgerloom.copybook.parse_copybook`.  Byte sizes follow from
the pictures: 24 bytes for a simple transaction, 77 for a ledger transaction,
150 for a customer master record and 80 for a header/detail/trailer feed
record.
"""

from __future__ import annotations

from functools import lru_cache

from .copybook import Layout, parse_copybook

# Simple transaction, 24 bytes: packed id, text date YYYYMMDD and time HHMMSS,
# signed packed amount with two implied decimals.
TRXN_COPYBOOK = """\
       01 TRXN-REC.
          05 TRXN-ID     PIC 9(9)       COMP-3.
          05 TRXN-DT     PIC X(8).
          05 TRXN-TM     PIC X(6).
          05 TRXN-AMNT   PIC S9(7)V99   COMP-3.
"""

# Ledger transaction, 77 bytes: text id, packed 12-digit account, signed packed
# amount, debit/credit flag, display dates and times, currency, channel and a
# free-text description.
LEDGER_COPYBOOK = """\
       01 LEDGER-TRXN-REC.
          05 TRXN-ID        PIC X(10).
          05 ACCT-ID        PIC 9(12)      COMP-3.
          05 TRXN-AMT       PIC S9(7)V99   COMP-3.
          05 TRXN-TYPE      PIC X(1).
          05 TRXN-DATE      PIC 9(8).
          05 TRXN-TIME      PIC 9(6).
          05 POST-DATE      PIC 9(8).
          05 POST-TIME      PIC 9(6).
          05 CURRENCY-CODE  PIC X(3).
          05 CHANNEL-CODE   PIC X(3).
          05 TRXN-DESC      PIC X(20).
"""

# Customer master, 150 bytes: a name group, two phone slots and an 8-byte
# unsigned binary income.
CUSTMAST_COPYBOOK = """\
       01  CUSTOMER-REC.
           05 CUST-ID PIC X(10).
           05 CUST-NM.
              10 CUST-FST-NM PIC X(50).
              10 CUST-LST-NM PIC X(50).
           05 CUST-DOB PIC X(8).
           05 CUST-PHONE-NUMBERS OCCURS 2 TIMES.
              10 CUST-PHONE-NO PIC X(12).
           05 CUST-INCOME PIC 9(10) COMP.
"""

# Header/detail/trailer feed, 80 bytes.  Byte 0 is the record type and every
# view starts at offset 0; the record is as long as the longest view, and the
# shorter views end in padding.
FEED_COPYBOOK = """\
       01 FILE-REC.
          05 HDR-REC.
             10 HDR-REC-TYPE       PIC X(1).
             10 HDR-FEED-NAME      PIC X(20).
             10 HDR-BUS-DATE       PIC 9(8).
             10 HDR-RUN-TIME       PIC 9(6).
             10 FILLER             PIC X(45).
          05 DTL-REC REDEFINES HDR-REC.
             10 DTL-REC-TYPE       PIC X(1).
             10 DTL-ACCT-ID        PIC X(12).
             10 DTL-TXN-COUNT      PIC 9(1).
             10 DTL-TXN-CODES OCCURS 5 TIMES.
                15 DTL-TXN-CODE    PIC X(3).
             10 DTL-AMOUNT         PIC S9(7)V99 COMP-3.
             10 FILLER             PIC X(46).
          05 TRL-REC REDEFINES HDR-REC.
             10 TRL-REC-TYPE       PIC X(1).
             10 TRL-RECORD-COUNT   PIC 9(9).
             10 TRL-TOTAL-AMOUNT   PIC S9(11)V99 COMP-3.
             10 FILLER             PIC X(63).
"""


@lru_cache(maxsize=None)
def trxn_layout() -> Layout:
    return parse_copybook(TRXN_COPYBOOK)


@lru_cache(maxsize=None)
def ledger_layout() -> Layout:
    return parse_copybook(LEDGER_COPYBOOK)


@lru_cache(maxsize=None)
def custmast_layout() -> Layout:
    return parse_copybook(CUSTMAST_COPYBOOK)


@lru_cache(maxsize=None)
def feed_layout() -> Layout:
    return parse_copybook(FEED_COPYBOOK)

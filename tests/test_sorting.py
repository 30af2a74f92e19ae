"""The sorted extract against Python's own sort, and the files it is written to."""

from __future__ import annotations

import os

import pytest

from ledgerloom.layouts import ledger_layout
from ledgerloom.plans.extracts import landed
from ledgerloom.plans.sorting import sort_extracts
from tests.bruteforce import encoding_of, records, rows

TABLES = ("ledger_extract", "booking_extract")


def test_nothing_to_sort(spark, small, tmp_path):
    empty = landed(spark, small, "ledger_extract").where("length < 0")
    assert sort_extracts([empty], ledger_layout(), ["acct_id"], str(tmp_path / "none")).isEmpty()

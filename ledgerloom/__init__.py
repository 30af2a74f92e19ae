"""Mainframe extracts and card transactions on Spark.

Fixed-length EBCDIC/ASCII extracts described by COBOL copybooks are read into
typed DataFrames, reconciled, converted and written back; the card and
customer CSV jobs run alongside.  Jobs live in :mod:`ledgerloom.plans` and
:mod:`ledgerloom.streaming`; the building blocks in :mod:`ledgerloom.sources`,
:mod:`ledgerloom.operators` and :mod:`ledgerloom.functions`.
"""

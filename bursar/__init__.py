"""Student billing and financial-aid analytics on Spark DataFrames.

Load and validate the six ledger tables, report on collections, arrears, payment trends, aid
coverage and rankings, and post payments, late fines and award decisions as set-based batch or
streaming jobs. Money stays decimal throughout.
"""

from bursar.sources.tables import Ledger, load_ledger, read_table

__all__ = ["Ledger", "load_ledger", "read_table"]

"""Ledger analytics on Spark: value flows, calls and trades of one smart contract.

Reports are DataFrame transformations over four raw tables (value transfers,
transactions, decoded event logs, address labels); see README.md.
"""

__version__ = "0.1.0"

"""The reports, each a DataFrame transformation plus a runner over a ledger folder."""

"""Report parameters and their defaults.

The reports are written for one tracked contract. Its address can be given
directly or looked up by label in address_labels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from ledgerlens.sources.tables import FEE_SINK_LABEL, TRACKED_CONTRACT_LABEL, Ledger, address_for_label


@dataclass(frozen=True)
class ReportParams:
    """Parameters shared by the contract reports.

    address: the contract (any case); None means look it up by `contract_label`.
    since: strict lower bound on event-log time for the trade reports (UTC).
    launch_date: the contract's launch day, forced into reporting week 1 and
        left out of the Thursday snapshots.
    tz: zone of the local-time heatmaps, daylight saving applied.
    top_k: length of the ranked reports.
    """

    address: str | None = None
    contract_label: str = TRACKED_CONTRACT_LABEL
    fee_sink_label: str = FEE_SINK_LABEL
    since: str = "2023-08-05 00:00:00"
    launch_date: str | None = "2023-08-10"
    tz: str = "US/Eastern"
    top_k: int = 20

    def resolved(self, ledger: Ledger) -> "ReportParams":
        """Parameters with the contract address looked up when it was not given."""
        if self.address is not None:
            return self
        return replace(self, address=address_for_label(ledger.labels, self.contract_label))


DEFAULTS = ReportParams()

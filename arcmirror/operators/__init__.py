"""DataFrame-in, DataFrame-out operators of the mirror: link extraction,
snapshot selection, planning, inventory checks, transfers, ledgers and log
analysis."""

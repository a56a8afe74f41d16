"""DataFrame-to-DataFrame steps of the ledger jobs."""

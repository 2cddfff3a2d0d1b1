"""Multi-output jobs: building and refreshing the written ledger and the full report."""

"""Multi-step jobs that write: loads, resets, rebuilds, backfills and exports."""

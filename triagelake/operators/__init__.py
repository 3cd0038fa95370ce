"""DataFrame operators: contracts, triage, store, dead letters, lake and reports."""

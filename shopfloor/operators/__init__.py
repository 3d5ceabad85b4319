"""DataFrame operators: reports, metrics, checks, changes and planning."""

"""Individual steps of the main jobs, each exposed as a query."""

"""DataFrame operators: feed landing, record cleaning, merging, metrics, reports and profiling."""

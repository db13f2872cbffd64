"""DataFrame operators: per-sender and per-destination history, profiling,
sampling and evaluation metrics."""

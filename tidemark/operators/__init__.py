"""DataFrame-to-DataFrame operators: typing, profiling, rule learning, validation, labeling, training."""

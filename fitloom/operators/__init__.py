"""DataFrame operators: preparation, encoding, splitting, models, evaluation, profiling."""

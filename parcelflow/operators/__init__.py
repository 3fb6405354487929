"""DataFrame-to-DataFrame operators: silver, gold, analytics, profiling, quality."""

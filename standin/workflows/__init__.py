"""Entry points that chain operators and persist their results: generation, loading, profiling and preflight checks."""

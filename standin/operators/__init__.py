"""DataFrame operators for generating, profiling, validating and merging table data."""

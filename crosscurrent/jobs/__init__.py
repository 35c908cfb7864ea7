"""End-to-end jobs. Each takes its inputs as DataFrames and its output locations as arguments."""

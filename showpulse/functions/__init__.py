"""Column expressions shared by the jobs: periods, result keys, payloads, globs."""

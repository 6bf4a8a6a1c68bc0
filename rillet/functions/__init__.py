"""Column expressions shared by the jobs: tokenizing, number parsing, blank and keyword tests."""

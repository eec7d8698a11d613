"""Data quality checks that list every invalid feed row, plus diagnostic and profiling tools."""

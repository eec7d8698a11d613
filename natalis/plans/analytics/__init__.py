"""Fact table analytics not covered by the report: cross-tabulations, trends and distributions."""

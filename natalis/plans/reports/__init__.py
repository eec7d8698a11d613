"""The consolidated birth report, its sections, and its text and SQL formats."""

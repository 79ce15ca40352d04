"""End-to-end jobs built from operators: the lazy loan book, report runs and persisted tables."""

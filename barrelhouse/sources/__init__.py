"""Data sources and storage: landing directories, CSV files and lake tables."""

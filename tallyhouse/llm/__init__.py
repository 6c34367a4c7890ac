"""Preparing text for language-model training: archives, extraction, filters, duplicates, mixing.

Operators take and return DataFrames and keep every column they were given.
Where a result needs more than one pass, intermediate tables are written to
the cluster's shared checkpoint folder, so a lost executor never costs more
than the step it was working on.
"""

"""Jobs: each reads the raw tables from a folder and runs one analysis.

Every job takes (spark, folder) and returns a DataFrame, so the same function serves
the command line, scheduled runs and tests.
"""

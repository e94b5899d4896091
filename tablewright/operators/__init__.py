"""Domain-agnostic DataFrame operators.

They take a DataFrame first and column names as arguments, so they compose with
``DataFrame.transform``. Temporary columns are prefixed with an underscore.
"""

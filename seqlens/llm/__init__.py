"""Text-corpus operators: tokenising, filtering, de-duplication and search.

Each module holds one operator over DataFrames; ``jobs`` applies them to
stored tables.
"""

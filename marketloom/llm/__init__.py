"""Text corpus preparation for language-model training: filtering, deduplication, scrubbing and packing.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators read only those two
columns, so other columns may have any name. Null text is treated as an empty string.
"""

"""Text corpus preparation for language models: filtering, deduplication, scoring and packing.

Document operators take a DataFrame with an integer `doc_id` column and a `text` column. Other
columns are ignored or passed through; any with the same name as an output column is overwritten.
Nothing else in the library depends on this package.
"""

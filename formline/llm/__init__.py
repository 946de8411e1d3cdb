"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Every operator takes a DataFrame and returns one row per input row, with the results as additional columns.
A result replaces an input column of the same name; all other columns pass through. Null text is treated
as empty. The `drop_*` functions return a subset of the rows with the columns unchanged.
"""

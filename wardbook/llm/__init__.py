"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Each operator takes a DataFrame of documents with an integer `doc_id` and a `text` column, and
returns every input row with result columns added. Existing columns of the same name are replaced,
and all others are passed through. Null text is treated as empty, and empty input gives empty output.
"""

"""Text preprocessing for language-model training: filtering, deduplication, mixing and packing.

Operators take a DataFrame of documents with `doc_id` and `text`, plus `lang` or `source` where
documented. Other columns, regardless of name, are ignored, or passed through unchanged by operators
that return documents. Null text is treated as an empty string, and empty input yields empty output.
"""

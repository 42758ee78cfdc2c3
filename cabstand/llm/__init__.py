"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes documents as a DataFrame with an integer `doc_id` and a string
`text`. It reads only its documented columns, so additional columns may have any name. Null text is treated
as empty. IDs may be null or duplicated: a document is identified by the composite key (`doc_id`, `text`).
"""

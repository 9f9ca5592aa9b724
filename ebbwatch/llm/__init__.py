"""Text corpus preprocessing for language-model training.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They
all follow these rules, in addition to those in their own docstrings:

- Null text is treated as empty, and text is never truncated.
- Ids may be null or duplicated. Every row is processed, and ties break by lowest id, nulls last.
- Empty input produces an empty result with the usual schema.
- Extra columns pass through, but are overwritten by output columns of the same name.
"""

"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``. The
following rules apply to every operator, in addition to those in its own docstring:

- Null text is treated as an empty string, and input text is never truncated.
- Null and duplicate ``doc_id`` values are allowed. Each row is a document, so a repeated row counts
  as a duplicate document.
- Other columns pass through, including nulls, unless replaced by an output column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.
"""

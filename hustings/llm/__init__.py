"""Corpus preparation for language-model training: filtering, deduplication, decontamination and mixing.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and share these rules:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its id and text. Rows that match on both count as one document, and each row gets that
  document's result. Rows that share only the id are different documents.
- When only one document can be chosen, the smallest id is used. Null ids sort last, and a text hash breaks ties.
- Empty input produces an empty result with the usual schema.
- Extra columns are ignored, regardless of their names. Operators that return input rows pass them through, except
  that a column added by the operator overwrites any existing column of the same name.
"""

"""Operators that turn a raw text corpus into training data for a language model.

All operators follow these conventions:

- Null text is treated as an empty string, and long texts are never truncated.
- An empty input produces an empty result with the usual schema.
- Operators that add columns preserve the existing ones. An input column with the same name as an
  added column is overwritten; no other column names are reserved.
- In comparisons, a document is identified by its id and text. Rows that match on both count as
  one document, and documents with a null id sort last.
"""

from riskcard.cluster import register_pickle_by_value

register_pickle_by_value(__name__)

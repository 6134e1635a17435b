"""Operators for preparing LLM training data from a document corpus.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless its
docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- null IDs are passed through like any other, and duplicate input rows produce duplicate output rows;
- empty input produces an empty result with the usual schema;
- other columns are never read, and any with the same name as an output column is overwritten.
"""

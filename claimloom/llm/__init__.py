"""Corpus preprocessing for LLM training: filtering, deduplication, repair, phrase mining, tokenization and packing.

Most operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Unless documented
otherwise, they preserve all input rows and columns and append their own output columns. For all operators:

- Null text is treated as an empty string. Text is never truncated. Statistics, scores, fingerprints, shingles,
  phrases and token counts are computed in chunks, keeping memory use under ten times the size of a very long text.
- An output column overwrites any input column of the same name. No other column names can collide.
- Empty input produces an empty result with the usual schema.
- When documents are compared, rows with the same ID and text count as one document: they get the same result and
  are not marked as duplicates of each other. Documents are ordered by ID, nulls last, with ties broken by text hash.
"""

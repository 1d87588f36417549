"""Operators that turn crawled pages and raw documents into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Operators that score or flag rows return each input row once, with the result columns added. A
  result column overwrites an input column of the same name; no other names can collide.
- Null text is treated as empty, and an empty input produces an empty result with the usual schema.
- Rows with the same `doc_id` and text count as one document and get the same result. Rows with the
  same id but different text are separate documents, ordered by a hash of the text. Null ids sort
  first.
- Texts are processed whole. A task holds a few megabytes of text at a time, or one longer text.
- Intermediate tables are written to `spark.checkpoint.dir`, so only one step has to be recomputed
  after an executor is lost.
"""

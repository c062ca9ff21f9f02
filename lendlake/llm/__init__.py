"""Operators that prepare a text corpus for training a language model.

Every operator takes a DataFrame and handles edge cases the same way:

- Null text is treated as empty, and text is never truncated.
- Each input row produces one output row. Where input columns are preserved, a result column
  overwrites an input column of the same name; no other column names are reserved.
- Rows with the same id and text are one document and get the same result. Rows with the same id
  but different text are different documents.
- When one document takes precedence over another, they are ordered by id ascending, nulls last.
  Ties are broken by a hash of the text, so results do not depend on partitioning.
- Empty input produces an empty result with the usual schema.

Intermediate results are materialized as Parquet under ``spark.checkpoint.dir``, so losing an
executor only reruns its active tasks. Nothing else in the library imports this package.
"""

"""Operators that prepare a text corpus for training language models.

They take documents as a DataFrame with ``doc_id`` and ``text``, and handle edge cases consistently:

* Rows with a null ``doc_id`` are dropped.
* Rows with a duplicate ``doc_id`` are processed separately, and each gets its own result.
* Null text is treated as an empty string. Texts are never truncated.
* Extra columns are ignored, regardless of name. If a column name is duplicated, the first
  occurrence is used.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written to the shared directory set by ``spark.checkpoint.dir``, and every
task is a pure function of its input, so losing an executor only causes recomputation.
"""

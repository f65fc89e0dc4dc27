"""Operators that prepare text corpora and embeddings for training language models.

Nothing else in the library depends on this package. All operators follow these conventions:

* Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
* Empty input produces empty output.
* Texts are never truncated, so task memory scales with the longest text.
* Unless documented otherwise, document operators preserve all input rows and columns and append
  their output columns. An input column with the same name as an output column is replaced.
* Intermediate DataFrames are checkpointed to ``spark.checkpoint.dir`` to survive executor loss.
"""

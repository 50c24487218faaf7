"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* empty input produces an empty result with the usual schema;
* extra columns are ignored regardless of their names, and ties are broken by the smallest ID;
* operators that return a ``Column`` evaluate each row independently, so null and duplicate IDs do not affect them;
* operators that return a DataFrame keyed by ``doc_id`` drop rows with a null ID and treat rows that share an ID as
  one document (see :func:`holdfast.llm.frames.deduplicate_by_key`).

Intermediate tables are written to ``spark.checkpoint.dir``. Nothing else in the library depends on this package.
"""

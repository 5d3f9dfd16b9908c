"""Text corpus preprocessing for language model training. Nothing else in the library depends on this subpackage.

Each operator takes and returns DataFrames; ``jobs`` applies them to the tables in a data directory. Documents have a
bigint ``doc_id`` column and a ``text`` column. Unless an operator documents otherwise:

- null text is treated as empty, and long text is never truncated;
- duplicate rows produce identical results, and an empty input produces an empty result;
- other columns are never read, and any with the same name as an output column is overwritten.
"""

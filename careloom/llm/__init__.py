"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with a `text` column and, where documents are compared
or labelled, an integer `doc_id`. Unless its docstring says otherwise:

- it returns every input row, including duplicates, with its output columns added;
- output columns overwrite input columns of the same name, and all other columns pass through;
- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema.

`careloom.llm.jobs` applies the operators to stored tables. Nothing else in the library depends on
this package.
"""

"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Unless documented otherwise:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- text is never truncated, regardless of length;
- each input row produces one output row, even if its id is null or duplicated, and empty input produces empty output;
- other columns are ignored, regardless of name. Columns added by an operator overwrite those of the same name.
"""

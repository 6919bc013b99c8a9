"""Text corpus preparation for language-model training: filter, deduplicate, mix, shard, count and format.

Most operators take a DataFrame of documents with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as an empty string, and null is a valid id.
- Rows with the same id and text are treated as one document and get one result.
- Other columns pass through regardless of name, except that an output column replaces one of the same name.
- Empty input produces an empty result with the usual schema.

Nothing else in the library depends on this subpackage.
"""

"""Text corpus preparation for language-model training: filter, deduplicate, mix, pack and shard.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless
documented otherwise, they follow these conventions:

- Words are delimited by ASCII whitespace, and lines by a line feed.
- Null text is treated as an empty string. Long texts are never truncated.
- A `doc_id` may be null or duplicated. When the smallest id is selected, nulls sort last.
- Extra columns are passed through, but an output column overwrites one of the same name.
- Empty input produces an empty result with the usual schema.
"""

from starmart.session import register_pickle_by_value

register_pickle_by_value(__name__)

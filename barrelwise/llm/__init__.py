"""Operators that turn raw text, pages and conversations into training data for language models.

Documents are rows with `doc_id` and `text`. Operators that return documents preserve all other
columns, except that a result column replaces an input column of the same name.
"""

from barrelwise.session import register_module_by_value

register_module_by_value(__name__)

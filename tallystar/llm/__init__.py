"""Operators that turn crawled pages and raw documents into training data for language models.

Documents have an integer `doc_id` and a `text` column; pages have `page_id`, `url` and `html`.
Nothing else in the library imports this package.
"""

from tallystar.session import register_pickle_by_value

register_pickle_by_value(__name__)

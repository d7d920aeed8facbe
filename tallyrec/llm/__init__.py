"""Operators that turn a web crawl into training text for language models.

They take documents as a DataFrame with ``doc_id`` and ``text``, or pages with ``page_id``, ``url`` and ``html``.
Nothing else in the library depends on this subpackage.
"""

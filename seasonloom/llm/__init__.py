"""Text corpus preparation for language model training: extract, filter, deduplicate, decontaminate and pack.

Document operators read the columns ``doc_id`` (an integer) and ``text``; web page operators read ``url``
and ``html``. The rest of the library does not depend on this package.
"""

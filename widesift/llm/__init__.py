"""Text curation for language-model training.

Text operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of name.
Null text is treated as empty, and an empty table produces an empty result. Nothing else in the
library depends on this package.
"""

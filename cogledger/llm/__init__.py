"""Operators that prepare text corpora for training language models.

Documents have a ``doc_id`` and a ``text``. ``queries`` applies each operator to a folder of tables.
"""

from cogledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

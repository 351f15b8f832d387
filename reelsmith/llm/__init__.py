"""Operators that prepare text for training language models: filtering, deduplication, mixing and encoding.

Document DataFrames have an integer ``doc_id`` column and a ``text`` column. Other columns may have any name.
Operators that add columns to their input overwrite existing columns of the same name.
"""

from reelsmith.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

"""Operations on text corpora for training data: filtering, dedup, tokens and search.

Each module holds one operator with its own general interface; ``queries``
applies them to a folder of tables. Documents are a table with ``doc_id`` and
``text``; all operators read whole texts and keep every row.
"""

"""Operators for preparing text corpora as model training data.

Each module holds one operator over a ``documents`` or ``pages`` DataFrame;
``queries`` applies them to a folder of tables.
"""

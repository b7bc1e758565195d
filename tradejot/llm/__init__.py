"""Operators that prepare text corpora for training language models.

Each module holds one operator: DataFrames in, a DataFrame out. Nothing else in
the package imports this one. Intermediate tables go to the shared checkpoint
folder of the session (see ``tables.stored``), never to a machine-local folder.
"""

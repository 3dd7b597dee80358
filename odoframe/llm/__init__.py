"""Operators that prepare text for training language models.

Each module holds one operator with a DataFrame interface; ``queries`` applies
them to a folder of tables with production parameters.
"""

"""Operators that prepare web-scale text for training language models.

Nothing else in ``caudal`` imports this package; it only borrows the session
helpers of the library.
"""

"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. It uses Python UDFs, so the library must also be
available on the executors: install it there, or ship it with ``--py-files``.
"""

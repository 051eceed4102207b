"""Operators that prepare large text corpora for language-model training.

Each module holds one operator as ``DataFrame -> DataFrame`` functions plus the
query that applies it to a table.  ``textblocks`` and ``components`` are shared
helpers.  Nothing outside this subpackage imports it.
"""

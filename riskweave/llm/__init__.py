"""Preparing text corpora for language-model training, as Spark jobs.

``jobs`` holds the ready-made jobs over a folder of tables; every other
module is one operator on DataFrames.  The rest of the package does not use
this subpackage.
"""

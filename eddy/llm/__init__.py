"""Operators that prepare text for training language models.

Each module holds one operator with its general interface, and the job that applies it to
the stored tables.  Jobs take ``(spark, tables_dir)``; operators take DataFrames.
"""

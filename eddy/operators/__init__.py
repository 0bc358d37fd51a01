"""Reusable DataFrame operators.  Each takes and returns DataFrames (batch or streaming
where Spark allows it) and states its partitioning behaviour in its docstring."""

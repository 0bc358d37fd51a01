"""eddy: text, log and event-stream analytics on Spark DataFrames.

The package is organised by layer:

* ``eddy.sources``   - declared table schemas, readers and a replay source for streams
* ``eddy.functions`` - column expressions (legacy split rules, strict number parsing,
                       site distances, epoch arithmetic)
* ``eddy.operators`` - reusable DataFrame -> DataFrame operators (tokenize, keyed
                       aggregates, joins, time windows, running aggregates, lateness)
* ``eddy.plans``     - the batch jobs, one function per job taking ``(spark, tables_dir)``
* ``eddy.streaming`` - the Structured Streaming jobs with checkpointed, resumable state
"""

__version__ = "0.1.0"

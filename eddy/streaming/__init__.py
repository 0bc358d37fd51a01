"""Structured Streaming jobs with checkpointed progress and exactly-once stored output.

Every job writes through ``epoch_sink``: the rows of micro-batch ``n`` go to partition
``epoch=n`` of a table, replacing whatever an earlier attempt of the same micro-batch
left there.  With a replayable file source and the checkpoint, a restarted or re-run
batch therefore never counts twice.  Final answers are read from those tables.
"""

"""Batch jobs.  Each public job takes ``(spark, tables_dir)``, reads the tables it needs
from ``tables_dir`` and returns its result as a DataFrame; jobs that store output write it
below the session's checkpoint folder (see ``eddy.session.work_dir``)."""

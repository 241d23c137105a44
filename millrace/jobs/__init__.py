"""Ready-made jobs over the tables of ``millrace.jobs.tables``.

A job is a function of a session and the folder that holds the tables, and returns its result as a
DataFrame. Jobs that store or count something also take a ``Run``. It says where the outputs go, by
default into the session's shared folder. Afterwards ``run.outputs`` has their locations, row counts
and counters, and ``run.unreported_counters()`` has the counters of a result that was not stored.
"""

"""DataFrame operators of the pipeline.  Each takes and returns DataFrames and
does no I/O; jobs in ``fleetpulse.jobs`` wire them to tables."""

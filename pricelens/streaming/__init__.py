"""Incremental loading: keep the observations and reports current as sheet deliveries arrive.

:mod:`pricelens.streaming.loads` cleans each batch of deliveries once and appends it to
plain Parquet tables.  Which deliveries still count is decided when the tables are read.
:mod:`pricelens.streaming.jobs` has the batch load up to a cutoff and the stream,
:mod:`pricelens.streaming.alerts` the alerts on single markets.
"""

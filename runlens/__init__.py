"""runlens: Spark DataFrame jobs for the timing data that batch image-processing runs leave behind.

A processing run writes one measurement CSV per finished site (one field of view of one well of one
plate), with the seconds each pipeline module took. A manifest gives each file's modification time,
which is when the site finished. runlens turns those files into a run table (one row per site) and
answers: how fast did the run go, where did it stall, which modules cost most, and which sites report
odd execution times.

Every function takes and returns DataFrames and stays lazy, so Catalyst plans the whole chain:

- ``runlens.sources``: read measurement files, tar archives and the manifest; store and export tables.
- ``runlens.operators``: run-table reports (completion order, gaps, throughput, module timings,
  outliers).
- ``runlens.plans``: whole ingest jobs that chain sources and operators.
- ``runlens.streaming``: the same ingest and hourly report as Structured Streaming queries.
- ``runlens.functions``: the column expressions shared by all of the above.
"""

__version__ = "0.1.0"

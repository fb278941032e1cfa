"""shelfwise: retail sales, stock and customer-history analytics on PySpark.

Layers:

* ``sources``   -- reading source tables and stock files, versioned table writes.
* ``functions`` -- column expressions shared by the jobs (line amount, exact ratios, ...).
* ``operators`` -- DataFrame -> DataFrame building blocks (daily/weekly facts, closing
  stock, type-2 history, reports, sketches, forecasts).
* ``plans``     -- the jobs a data team schedules: full, incremental and backfill loads,
  the customer history refresh and the nightly ``refresh_all``; each reads source
  tables from a folder and returns a DataFrame.
* ``streaming`` -- Structured Streaming versions of the refresh jobs.
"""

__version__ = "0.1.0"

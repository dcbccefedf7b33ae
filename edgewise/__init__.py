"""edgewise: follow-graph and coordinate-matrix analytics as Spark DataFrame jobs.

The package is organised by what a reader looks for:

* ``sources``   -- reading the typed tables and raw text lines, writing text and stage files
* ``functions`` -- column expressions: field validation, line parsing, report formatting
* ``operators`` -- DataFrame-in, DataFrame-out building blocks (degrees, hops, ranks, matrices)
* ``plans``     -- end-to-end jobs that chain operators, store stages and resume after a stop
* ``streaming`` -- Structured Streaming versions of the line ingest and the degree histogram

Everything runs as Spark expressions on the executors; only scalars (counts, thresholds,
"is the frontier empty") come back to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

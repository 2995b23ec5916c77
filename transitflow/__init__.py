"""transitflow: transit-operations analytics as Spark DataFrame jobs.

Sub-packages:

- ``sources``   reading feed tables, documents and streams; writing results
- ``functions`` column expressions (calendar fields, bands, factors, JSON)
- ``operators`` DataFrame -> DataFrame building blocks (flows, congestion,
                profiles, time series, ingest, spatial, graph, text, models)
- ``streaming`` Structured Streaming versions of the live-state operators
- ``plans``     jobs that read a folder of tables and compose operators
"""

__version__ = "0.1.0"

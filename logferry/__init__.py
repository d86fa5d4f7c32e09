"""logferry: load archived message logs into date-partitioned lake tables with Spark.

The package is a set of DataFrame-to-DataFrame building blocks plus the jobs
composed from them:

* ``sources``    - read the message log (stored table or live broker) and cut
                   arrival windows out of it.
* ``functions``  - column expressions: payload decoding, type names, timestamps.
* ``operators``  - cleaning steps and profiles over decoded records and over
                   table metadata (snapshots, files, scheduler runs).
* ``sinks``      - create, append to, evolve, merge into and compact tables.
* ``plans``      - whole jobs: load one window, backfill many, load every
                   topic, nightly maintenance.
* ``streaming``  - the same loads driven by Structured Streaming.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"

"""quarry: distributed DataFrame operators for preparing and analysing messy data.

The package is organised by layer:

* ``quarry.functions``  - Column expressions (tokenizers, recodes, calendar helpers).
* ``quarry.operators``  - DataFrame-to-DataFrame building blocks (aggregations,
  gap filling, density clustering, recommenders, graph algorithms).
* ``quarry.plans``      - end-to-end jobs that read the raw tables and return results.
* ``quarry.sources``    - readers and writers for text, CSV, JSON and Parquet.
* ``quarry.streaming``  - incremental versions of jobs on Structured Streaming.
"""

__version__ = "0.1.0"

"""panelkit: turn raw farm-administration extracts into a pseudonymised, analysis-ready panel on Spark.

The package is organised as plain functions:

* ``panelkit.functions`` – ``Column -> Column`` cleaning rules (numbers, dates, flags, keys, shares).
* ``panelkit.operators`` – ``DataFrame -> DataFrame`` operators (projection, joins, reshaping, sampling).
* ``panelkit.sources`` – readers for delimited extracts and Parquet tables, and the panel sink.
* ``panelkit.plans`` – the panel stages, the assembled panel, data-quality reports and the split/model jobs.
* ``panelkit.streaming`` – incremental versions of the preparation stages on Structured Streaming.
"""

__version__ = "0.1.0"

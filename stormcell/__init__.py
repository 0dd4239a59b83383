"""stormcell: weather-radar scans and tornado alerts as Spark DataFrame jobs.

The package turns an archive of decoded radar scans, a station list, scan
labels, model scores and stored predictions into the tables a severe-weather
team needs: preprocessed scans and training tensors, labelled splits,
exact evaluation metrics, a model registry, prediction records, and
proximity alerts for watched locations, in batch or with Structured
Streaming.

Layout:
  sources/    readers and writers (tables, scan listings, archives, sinks)
  functions/  column expressions (file-name parsing, geometry, scoring, arrays)
  operators/  DataFrame -> DataFrame building blocks
  plans/      named jobs of (spark, tables_dir) that read tables and run operators
  streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""hydrorank: rank listed companies by their exposure to water scarcity, on Spark.

Sub-packages:

* ``sources``   - declared schemas, table readers and versioned table writers.
* ``functions`` - column expressions (text cleaning, country codes, symbol rules,
  payload parsing) and distributed rank / quantile / statistics helpers.
* ``operators`` - DataFrame -> DataFrame building blocks (universe, exposure,
  ingest, prices, labels, features, scores, models, explanations, reports).
* ``plans``     - end-to-end jobs that read the raw tables from a folder and
  return (and where asked, publish) one result table each.
* ``streaming`` - Structured Streaming upserts over landed vendor batches.
"""

__version__ = "0.1.0"

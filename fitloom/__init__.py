"""fitloom: supervised learning on tables as Spark DataFrame jobs.

Read and clean tabular data, encode categorical and numeric columns as
feature vectors, split rows reproducibly, fit linear regression, logistic
regression and random forest models with Spark ML, evaluate and tune them,
and write predictions back as tables.

Subpackages:

* ``sources``   -- declared table schemas, CSV ingest, table sinks, scratch space
* ``functions`` -- column expressions (hash buckets, null/NaN checks, vector output)
* ``operators`` -- preparation, encoding, splitting, models, evaluation, profiling
* ``plans``     -- end-to-end jobs for the bank, card and shop tables
* ``streaming`` -- Structured Streaming ingest and scoring jobs
"""

__version__ = "0.1.0"

"""feedlens: context-aware feed recommendation analytics as Spark DataFrame jobs.

The package turns play, view and engagement logs into labelled (user, post,
context) rows, encodes them for field-aware factorization machines (FFM),
trains and scores such models, evaluates them with exact AUC, NDCG and MAP,
finds embedding neighbours and blends several objectives into ranked feeds.

Every operator is a function from DataFrames to a DataFrame, so Catalyst plans
each job as a whole. Sub-packages:

- ``sources``: table schemas, stage tables and the text interchange formats.
- ``functions``: column expressions (referrer classes, buckets, hashing, vectors).
- ``operators``: the relational building blocks of every job.
- ``plans``: end-to-end jobs and their entry points over a folder of tables.
"""

__version__ = "0.1.0"

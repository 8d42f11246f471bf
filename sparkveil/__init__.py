"""sparkveil: tokenization, redaction and de-identification as Spark jobs.

The package rebuilds the data work of a sensitive-data vault on Spark:
tokenize table columns while keeping them joinable, read and query them under
redaction levels, apply inserts, upserts, updates and deletes as pure
DataFrame-to-DataFrame steps, find and replace personal data in free text and
in file collections, restore it on request, search audit logs, and protect
streams the same way.

Layout:

* ``functions``  -- column expressions (keyed hashing, token shapes, masks,
  redaction levels, span detection and splicing).
* ``sources``    -- readers for vault tables and uploaded file collections.
* ``operators``  -- DataFrame-in, DataFrame-out operators (records, tokens,
  reads, SQL views, audit search, cards, text, files, guardrails).
* ``plans``      -- end-to-end jobs over the vault tables, each taking
  ``(spark, data_dir)``.
* ``streaming``  -- Structured Streaming versions of the ingest, release and
  file jobs.
"""

__version__ = "0.1.0"

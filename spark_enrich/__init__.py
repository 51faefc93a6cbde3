"""Spark-native company enrichment.

Reads listing pages of portfolio companies, a large organization export and recorded
HTTP responses for detail and fund pages, matches companies to organizations by name,
resolves detail pages and fund links, and writes enriched JSON Lines.

Modules:

* ``schemas``    -- explicit schemas of every record the jobs read and write.
* ``functions``  -- column expressions (JSON output, rich text, URLs, name forms).
* ``sources``    -- table, JSON Lines, gzip and HTTP readers and writers.
* ``operators``  -- reusable ``DataFrame -> DataFrame`` steps (parsing, joins, lookups,
  sketches, matching, clustering, scoring).
* ``plans``      -- whole jobs, each a function of ``(spark, root)`` where ``root`` is the
  folder holding the input tables.
* ``streaming``  -- the same extraction and enrichment as Structured Streaming queries.
"""

__version__ = "0.1.0"

"""lectern: text-corpus and forum analytics as Spark DataFrame jobs.

Subpackages:

- ``functions``: column expressions (word and sentence cutting, UTC calendar
  parts from epoch text, keyed sampling).
- ``sources``: declared schemas, table and file readers, versioned publishing.
- ``operators``: DataFrame-to-DataFrame building blocks (words, sentences,
  entities, sentiment, comments, posts, reductions, reports, JSON events,
  reply trees, approximate aggregates, classifier).
- ``plans``: whole jobs taking a session and a data folder.
- ``streaming``: jobs that keep result tables current from a comment feed.
"""

__version__ = "0.1.0"

"""watchlake: watchlist entity data preparation and loading on Spark.

The package turns a dataset catalog and three kinds of watchlist feeds (flat CSV
files, nested JSON Lines and an entity-attribute-value statement feed) into one
entity table with provenance, publishes dated CSV snapshots, infers column types
and loads only unseen records into typed tables. Every operator is a function from
DataFrames (or a table folder) to a DataFrame, so Catalyst plans whole jobs.

Subpackages:

* ``functions`` - Column helpers (Unicode trim, slugs, value classes, casts).
* ``sources`` - readers for the catalog, feed files, nested lines, statements,
  snapshot trees and stored target tables.
* ``operators`` - catalog selection, consolidation, entity building, type
  inference, schema reconciliation and incremental-load logic.
* ``plans`` - whole jobs: extraction, snapshot publishing, table loading, sinks
  and reports.
* ``streaming`` - Structured Streaming variants of consolidation and loading.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

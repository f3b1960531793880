"""gridlayers: an energy data warehouse built on PySpark.

The library ingests hydro-plant, market and sensor feeds, refines meter
readings through raw, validated (ods), enriched (dds) and mart (cdm) layers,
deduplicates feeds by key, runs data-quality checks and keeps partitioned
tables current with incremental loads, history, retention and backups.

Operators are ``DataFrame -> DataFrame`` functions built from Spark's own
expressions; jobs in :mod:`gridlayers.plans` wire them to stored tables.
"""

from gridlayers.session import DEFAULT_AS_OF, create_session, ensure_utc

__all__ = ["DEFAULT_AS_OF", "create_session", "ensure_utc"]

"""fleetpulse: 30-day equipment-failure risk analytics on Apache Spark.

The library turns monthly fleet-health snapshots into curated, quality-checked
rows, model features, MLlib classifiers, stored risk scores with action tiers,
drift and distribution monitoring, and reporting views.  Every operator is a
DataFrame function, so Catalyst plans, prunes and pushes down across the whole
chain, and every job scales with the size of the input tables.

Sub-packages:

* ``sources``    - table readers, CSV extract parsing, versioned and append-only sinks
* ``functions``  - column expressions (exact ratios, tiers, hash splits, fingerprints)
* ``operators``  - quality rules, curation, features, scoring, monitoring, reports
* ``ml``         - training matrix, classifiers, evaluation and the model registry
* ``plans``      - multi-stage jobs (monthly refresh, layer publishing)
* ``streaming``  - Structured Streaming ingest, quality checks and alerts
* ``jobs``       - one entry point per named query, each taking ``(spark, data_dir)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"

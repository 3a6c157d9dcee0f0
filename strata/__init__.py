"""strata: layered (bronze, silver, gold) data pipelines as Spark DataFrame jobs.

The package loads landed CSV exports, JSON snapshot feeds and paged API records,
cleans and flattens them, checks their quality, keeps history and current-state
tables through appends and keyed upserts, and builds reports on top.

Layout:

* ``functions``  column expressions (text cleaning, parsing, bands, formatting)
* ``sources``    readers for landed files, in-memory records and paged APIs
* ``sinks``      the layered warehouse: write modes, schema checks, catalog
* ``operators``  DataFrame -> DataFrame building blocks (shape, snapshots,
                 upsert, reports, quality checks)
* ``plans``      the jobs of each domain: marketplace, bikeshare, directory, catalog
* ``streaming``  incremental ingest and current-state maintenance
"""

__version__ = "0.1.0"

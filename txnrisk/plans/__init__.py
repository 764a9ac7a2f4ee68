"""End-to-end jobs: ingestion, reload, the gated daily run, the backfill, and
the catalogue of named jobs over a folder of tables."""

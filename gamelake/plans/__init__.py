"""Multi-step jobs that read and write the store (ingest, full reload)."""

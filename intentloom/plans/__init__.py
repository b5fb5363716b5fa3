"""End-to-end batch jobs composed from the operators: prepare, ingest, train, release, predict and retrain."""

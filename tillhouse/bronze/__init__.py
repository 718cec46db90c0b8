"""The bronze layer: source rows ingested unchanged, one batch per run."""

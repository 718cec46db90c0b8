"""Storage layer: append-only batches, upsertable tables and scratch space."""

"""End-to-end pipelines that load source data through the bronze, silver and gold layers."""

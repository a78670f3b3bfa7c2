"""Multi-step pipelines for loading, importing, reporting and managing the lifecycle of a store's tables."""

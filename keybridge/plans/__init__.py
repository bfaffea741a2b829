"""The food-composition warehouse built from the generic operators: specs, loads, staging,
integration, quality checks, reports, the full pipeline and runnable jobs."""

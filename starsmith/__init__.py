"""Build star-schema warehouses from flat extracts on Spark."""

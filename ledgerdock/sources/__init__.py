"""Data sources and sinks: deliveries, manifests, the warehouse and databases."""

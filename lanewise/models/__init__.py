"""Statistical models of delivery performance."""

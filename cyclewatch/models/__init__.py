"""Statistical models. Pooled models are fitted from fixed-size aggregates and scored in Spark."""

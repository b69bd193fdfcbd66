"""Statistical models of demand, fitted from partial aggregates for all series at once."""

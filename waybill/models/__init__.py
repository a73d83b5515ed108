"""Models trained on past deliveries: predictions, risk weights, zones and vehicle maintenance."""

"""ML on exchange data: outcome forecasting, classification, clustering and anomaly detection."""

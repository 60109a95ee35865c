"""Models trained on transactions: risk scoring, anomaly detection, segmentation and forecasting."""

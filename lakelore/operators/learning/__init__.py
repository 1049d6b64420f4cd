"""Feature engineering, clustering, prediction and forecasting."""

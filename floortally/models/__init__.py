"""Models trained on play data: churn, patron value, segmentation, forecasts, recommendations, anomalies and uplift."""

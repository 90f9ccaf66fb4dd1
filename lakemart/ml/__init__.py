"""ML models trained on warehouse data: delivery forecasts, review sentiment, hub locations and recommendations."""

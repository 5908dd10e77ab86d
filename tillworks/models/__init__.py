"""Models trained on historical data: risk, forecasting, segmentation and recommendations."""

"""Models trained on sales data: segmentation, forecasting, repeat purchase prediction and recommendations."""

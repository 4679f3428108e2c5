"""Models trained on order history: segmentation, offers, forecasting and repeat purchases."""

"""Models trained on the sales data: valuation, tenure, volume forecasting and market segmentation."""

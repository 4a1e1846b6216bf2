"""Models trained on order lines: margins, losses, forecasts, clustering and recommendations."""

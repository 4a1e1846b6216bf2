"""The 19 standard profitability, customer and trend reports. Each takes a ``Facts`` instance."""

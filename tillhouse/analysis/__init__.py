"""Sales analyses beyond the standard reports. Each takes order lines and counts every line once."""

"""Models fitted to the feeds: product suggestions, conversions, cost forecasts and attribution."""

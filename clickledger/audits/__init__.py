"""Data quality audits for the feeds and the reports built on them."""

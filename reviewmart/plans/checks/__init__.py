"""Data quality checks on the feeds and the star schema."""

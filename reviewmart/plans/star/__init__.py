"""Building and maintaining the star schema."""

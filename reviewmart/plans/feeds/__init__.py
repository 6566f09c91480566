"""Reading, cleaning and staging the feeds."""

"""Reports on the feeds and the star schema, implemented as DataFrame transformations."""

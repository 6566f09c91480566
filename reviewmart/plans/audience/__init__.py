"""Review and reviewer analytics."""

"""Individual column expressions, applied to an entire feed to inspect the result for every value."""

"""Rating reports by month, category and brand."""

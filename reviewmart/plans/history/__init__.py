"""SCD Type 2 history of the product dimension."""

"""``DataFrame -> DataFrame`` transformations for loads, and helpers shared by reports."""

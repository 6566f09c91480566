"""Individual read and write steps, run in isolation to inspect their effect on the data."""

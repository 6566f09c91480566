"""Sketches and ML models. These have no SQL equivalent, so tests measure their accuracy instead."""

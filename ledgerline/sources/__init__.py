"""Input tables and stored output tables."""

"""Market-data operators implemented as DataFrame transformations."""

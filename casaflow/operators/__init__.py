"""DataFrame-to-DataFrame operators over the layer tables."""

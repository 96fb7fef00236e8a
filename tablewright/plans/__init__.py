"""DataFrame-to-DataFrame transformations for the order domain."""

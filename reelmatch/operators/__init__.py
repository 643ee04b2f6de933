"""DataFrame-to-DataFrame transformations that are independent of the storage layer."""

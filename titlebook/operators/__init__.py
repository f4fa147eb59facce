"""DataFrame transformations that are independent of any file format."""

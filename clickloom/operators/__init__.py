"""DataFrame transformations that write only scratch data."""

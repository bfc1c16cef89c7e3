"""DataFrame transformations that implement the exact route operators."""

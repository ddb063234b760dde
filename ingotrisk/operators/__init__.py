"""DataFrame transformations, from cleaning raw input to computing risk metrics."""

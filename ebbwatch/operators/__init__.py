"""DataFrame transformations that turn order lines into labelled client periods."""

"""JSON layers for the network map."""

"""Service performance metrics: headways, punctuality, route deviation and fuel efficiency."""

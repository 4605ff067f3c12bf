"""Ticket-based ridership analytics: travel patterns, passenger loads and revenue."""

"""Operational views of active service, staff schedules, and passenger tickets and passes."""

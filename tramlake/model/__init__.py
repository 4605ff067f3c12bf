"""Declarative definitions of the tables, their constraints and their foreign keys."""

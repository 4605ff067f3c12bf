"""Data quality: constraint audits, plus deletes and key updates that preserve referential integrity."""

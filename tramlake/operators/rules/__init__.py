"""Row-level business rules, applied to incoming rows or to whole tables."""

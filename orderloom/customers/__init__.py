"""Per-customer features and customer dashboard metrics."""

"""Data quality audits and repairs for the source tables. Repairs never drop rows."""

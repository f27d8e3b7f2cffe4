"""Data quality validations and audits. They report issues and never modify the data."""

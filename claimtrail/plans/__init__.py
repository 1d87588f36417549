"""Business logic expressed as DataFrame transformations. This package does not write reports."""

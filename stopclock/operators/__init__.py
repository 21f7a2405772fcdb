"""Railway business logic as DataFrame transformations. Nothing in this package writes a table."""

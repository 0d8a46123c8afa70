"""DataFrame transformations for reporting and for the forum's business rules and constraints."""

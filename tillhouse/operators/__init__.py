"""The warehouse's business logic, implemented as pure DataFrame transformations."""

"""Business logic. Most operators are DataFrame transformations; those that update tables take a warehouse."""

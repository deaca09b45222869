"""DataFrame operators: reports, catalog, access, constraints and changes."""

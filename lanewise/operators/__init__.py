"""DataFrame transformations. They build query plans and do not write tables themselves."""

"""Graph search primitives, with no leg limit, that the route operators are built on."""

"""Reading and writing the outside world: source tables, CSV stages, JDBC."""

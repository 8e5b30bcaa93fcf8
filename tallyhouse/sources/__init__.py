"""Sources: source-system tables, JDBC snapshots, and stored or live REST replies."""

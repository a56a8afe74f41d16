"""Jobs over a folder of tables: each composes operators and sources."""

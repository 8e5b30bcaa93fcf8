"""Plans: the table builds and jobs of the warehouse, as DataFrame functions."""

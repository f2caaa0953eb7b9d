"""Dashboard datasets. Filters restrict the rows but never change a score or a flag."""

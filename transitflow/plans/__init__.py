"""Jobs: read a folder of feed tables, compose operators, return results."""

"""Column-level building blocks: payload fields, scalar cleaning, bins and labels."""

"""Column functions: JSON members, text rewrites, message formats."""

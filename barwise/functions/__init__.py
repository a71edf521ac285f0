"""Column-expression helpers: calendar arithmetic and trailing-window building blocks."""

"""Column-expression building blocks: strict JSON, JSON kinds, regex, time text."""

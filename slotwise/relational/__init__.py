"""Table-agnostic relational operations that handle data skew caused by hot keys."""

"""Task-local algorithms that operate on a single document or bounded block. Spark handles the partitioning."""

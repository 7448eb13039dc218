"""Long-running stages that connect operators to queues and tables."""

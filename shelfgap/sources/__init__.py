"""Read the allocator's tables, replicate them into the raw layer, and store results."""

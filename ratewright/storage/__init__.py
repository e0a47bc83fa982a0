"""Storage layer: scratch tables, atomically published outputs and incrementally merged tables."""

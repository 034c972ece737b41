"""Low-cost approximate queries with stated error bounds, based on compact sketches and samples."""

"""End-to-end jobs: households, holdings, edited tables, join benchmark, generation, catalog."""

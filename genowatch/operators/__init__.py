"""DataFrame -> DataFrame jobs: each takes and returns DataFrames and leaves
the physical plan to Catalyst and adaptive execution."""

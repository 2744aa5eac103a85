"""Set-based operators from DataFrames to DataFrames: relational building
blocks, gap-free identities, rule checks and referential actions."""

"""Staged ETL that seeds the shop from a source system.

Source contacts, geography, product names and sale lines are joined,
reshaped and numbered into the shop's customers, addresses, products, demo
orders and mirrored restock purchases.  Counts that a one-off seed script
would hard-code are parameters (``n=None`` takes the whole source), and
every numbering is a deterministic identity over a unique ordering.
"""

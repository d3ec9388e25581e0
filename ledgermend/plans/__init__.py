"""Repair plans: what to change, stored for review, then applied and resumed."""

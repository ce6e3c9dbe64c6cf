"""Composed jobs of the silver and gold layers and the reports built on them."""

"""Reusable, domain-neutral DataFrame operators."""

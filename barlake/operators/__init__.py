"""Relational operators on bars and logged answers."""

"""Reusable DataFrame transformations, designed to avoid data skew from hot keys."""

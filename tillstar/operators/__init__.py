"""Reusable DataFrame transformations that are independent of storage paths and tolerate heavy key skew."""

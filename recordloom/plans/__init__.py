"""Distributed building blocks that stay parallel under heavy key skew."""

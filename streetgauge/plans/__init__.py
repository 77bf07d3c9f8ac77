"""Distributed building blocks that keep tasks balanced under key skew."""

"""Fit, apply and evaluate rating models."""

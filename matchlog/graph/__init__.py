"""Iterative algorithms on the teammate and win/loss graphs."""

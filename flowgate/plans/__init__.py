"""Specs: parsing, checking and running dataflows."""

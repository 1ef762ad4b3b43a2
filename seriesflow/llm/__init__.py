"""Preparation of training text: quality, duplicates, decontamination, personal data, mixing and search."""

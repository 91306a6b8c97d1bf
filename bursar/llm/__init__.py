"""Operators for preparing large text corpora: scoring, packing, counting, searching, cleaning."""
